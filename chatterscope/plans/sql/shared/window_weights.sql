-- uses: bucket_counts post_windows
WITH members AS (SELECT * FROM bucket_counts JOIN post_windows ON id = post_id WHERE origin = 'feed')
SELECT window_end, bucket, n, df, ln((n + 1) / (df + 1)) AS idf
FROM (SELECT window_end, bucket, count(*) AS df FROM members GROUP BY ALL)
JOIN (SELECT window_end, count(DISTINCT post_id) AS n FROM members GROUP BY ALL) USING (window_end)
