-- uses: processed_corpus strict_hits
WITH judged AS (
    SELECT relevant, unnest(['strict', 'lenient']) AS matcher,
        unnest([row_id IN (SELECT row_id FROM strict_hits), labelled]) AS selected
    FROM processed_corpus JOIN relevance_labels USING (row_id)
)
SELECT matcher, count(*) FILTER (selected AND relevant) AS true_pos,
    count(*) FILTER (selected AND NOT relevant) AS false_pos,
    count(*) FILTER (NOT selected AND relevant) AS false_neg,
    count(*) FILTER (NOT selected AND NOT relevant) AS true_neg,
    true_pos / nullif(true_pos + false_pos, 0) AS precision_rate,
    true_pos / nullif(true_pos + false_neg, 0) AS recall_rate
FROM (SELECT unnest(['strict', 'lenient']) AS matcher) LEFT JOIN judged USING (matcher)
GROUP BY matcher
