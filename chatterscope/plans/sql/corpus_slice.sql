-- uses: processed_corpus
SELECT (row_number() OVER (ORDER BY row_id) - 1)::INT AS row_index, row_id, account, tweet, clean_tweet
FROM processed_corpus
QUALIFY row_index < 5 OR row_index BETWEEN 10 AND 19
