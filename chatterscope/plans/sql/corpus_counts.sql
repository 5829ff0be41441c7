-- uses: processed_corpus
SELECT (SELECT count(*) FROM corpus_rows) AS raw_rows, count(*) AS cleaned_rows,
    count(*) FILTER (tweet IS NULL) AS null_tweets, count(*) FILTER (clean_tweet = '') AS empty_tweets,
    count(*) FILTER (tags IS NULL OR mentions IS NULL) AS bad_list_rows, count(*) FILTER (labelled) AS labelled_rows
FROM processed_corpus
