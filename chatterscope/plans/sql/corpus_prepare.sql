-- uses: processed_rows crawled_corpus
SELECT id AS status_id, account, retweet, hash_tags, user_mentions, clean_tweet AS tweet, labelled AS contain_keywords
FROM processed_rows
WHERE origin = 'crawled' AND labelled AND id IN (SELECT status_id FROM crawled_corpus WHERE kept)
