-- The term counts of the security texts.
-- uses: text_terms term_buckets
SELECT origin, id, bucket, count(*) AS tf FROM text_terms JOIN term_buckets USING (term) WHERE matching GROUP BY ALL
