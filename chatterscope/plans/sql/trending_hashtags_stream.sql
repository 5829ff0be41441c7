-- uses: post_hashtags post_windows
SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY count(*) DESC, name)::INT AS place,
    name, count(*) AS occurrences
FROM post_hashtags JOIN post_windows USING (post_id)
GROUP BY window_end, name
QUALIFY place <= 10
