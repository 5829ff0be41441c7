-- uses: text_terms term_buckets
SELECT bucket, sum(uses)::BIGINT AS occurrences, count(*) AS distinct_terms,
    first(term ORDER BY uses DESC, term) AS top_term, max(uses) / sum(uses) AS top_share
FROM (SELECT term, count(*) AS uses FROM text_terms WHERE origin = 'feed' AND matching GROUP BY term)
JOIN term_buckets USING (term)
GROUP BY bucket
