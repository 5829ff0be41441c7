-- uses: bucket_counts
SELECT bucket, n, df, ln((n + 1) / (df + 1)) AS idf
FROM (
    SELECT bucket, count(id) AS df, (SELECT count(DISTINCT id) FROM bucket_counts WHERE origin = 'corpus') AS n
    FROM (SELECT range::INT AS bucket FROM range(500))
    LEFT JOIN (SELECT * FROM bucket_counts WHERE origin = 'corpus') USING (bucket)
    GROUP BY bucket
)
