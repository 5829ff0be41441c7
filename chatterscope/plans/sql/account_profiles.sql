-- uses: processed_corpus corpus_entities
SELECT account, row_count, retweets, labelled_rows, labelled_rows / row_count AS labelled_share, top_hashtag
FROM (
    SELECT lower(account) AS account, count(*) AS row_count, count(*) FILTER (retweet) AS retweets,
        count(*) FILTER (labelled) AS labelled_rows
    FROM processed_corpus
    GROUP BY 1
) LEFT JOIN (
    SELECT account, name AS top_hashtag
    FROM corpus_entities
    WHERE kind = 'hashtag'
    GROUP BY account, name
    QUALIFY row_number() OVER (PARTITION BY account ORDER BY count(*) DESC, name) = 1
) USING (account)
