-- uses: bucket_counts corpus_weights
SELECT *, ln((n + 1) / (df + 1)) AS new_idf
FROM (
    SELECT bucket, (SELECT count(DISTINCT (origin, id)) FROM bucket_counts) AS n, count(id) AS df, idf AS old_idf
    FROM corpus_weights LEFT JOIN bucket_counts USING (bucket)
    GROUP BY bucket, idf
)
