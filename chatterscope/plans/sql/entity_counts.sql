-- uses: corpus_entities
SELECT kind, name, count(*) AS row_count, count(*) FILTER (labelled) AS labelled_rows,
    count(DISTINCT account) AS accounts
FROM corpus_entities
GROUP BY ALL
