-- uses: text_terms post_windows
WITH members AS (
    SELECT DISTINCT window_end, id, term
    FROM text_terms JOIN post_windows ON id = post_id
    WHERE origin = 'feed' AND matching
), sizes AS (
    SELECT window_end, count(DISTINCT id) AS n FROM members GROUP BY ALL
), counts AS (
    SELECT window_end, term, count(*) AS posts FROM members WHERE term <> '' GROUP BY ALL
), compared AS (
    SELECT now.window_end, now.term, now.posts, sizes.n,
        coalesce(earlier.posts, 0) AS earlier_posts, coalesce(earlier_sizes.n, 0) AS earlier_n
    FROM counts now
    JOIN sizes USING (window_end)
    LEFT JOIN counts earlier ON earlier.term = now.term AND earlier.window_end = now.window_end - INTERVAL 60 SECOND
    LEFT JOIN sizes earlier_sizes ON earlier_sizes.window_end = now.window_end - INTERVAL 60 SECOND
)
SELECT window_end, term, posts, earlier_posts, posts * (earlier_n + 1) / (n * (earlier_posts + 1)) AS ratio
FROM compared
WHERE posts >= 5 AND posts * (earlier_n + 1) >= 3 * n * (earlier_posts + 1)
