-- uses: processed_corpus strict_hits keyword_patterns
WITH hits AS (
    SELECT keyword, strict, lenient
    FROM (SELECT *, true AS strict FROM strict_hits)
    FULL JOIN (
        SELECT row_id, keyword, true AS lenient
        FROM processed_corpus JOIN keyword_patterns ON contains(clean_tweet, lower(keyword))
    ) USING (row_id, keyword)
)
SELECT keyword, count(*) FILTER (strict AND lenient) AS both_rows,
    count(*) FILTER (strict AND lenient IS NULL) AS strict_only,
    count(*) FILTER (lenient AND strict IS NULL) AS lenient_only
FROM keyword_patterns LEFT JOIN hits USING (keyword)
GROUP BY keyword
