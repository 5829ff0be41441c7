-- uses: text_terms term_buckets
WITH placed AS (
    SELECT signed_hash, uses, unnest([200, 500, 2048, 16384, 262144]) AS buckets
    FROM (SELECT term, count(*) AS uses FROM text_terms WHERE origin = 'feed' AND matching GROUP BY term)
    JOIN term_buckets USING (term)
)
SELECT buckets, count(*) AS occupied, count(*) FILTER (terms > 1) AS shared, sum(masked) / sum(total) AS masked_share
FROM (
    SELECT buckets, count(*) AS terms, sum(uses) AS total, sum(uses) - max(uses) AS masked
    FROM placed
    GROUP BY buckets, (signed_hash % buckets + buckets) % buckets
)
GROUP BY buckets
