-- uses: bucket_counts corpus_weights
SELECT row_id, list_transform(range(500), lambda place: coalesce(weights[place], 0)) AS features, nonzeros, sq_norm
FROM (
    SELECT id AS row_id, map_from_entries(list((bucket::BIGINT, tf * idf))) AS weights,
        (count(*) FILTER (idf > 0))::INT AS nonzeros, sum(pow(tf * idf, 2)) AS sq_norm
    FROM bucket_counts JOIN corpus_weights USING (bucket)
    WHERE origin = 'corpus'
    GROUP BY id
)
