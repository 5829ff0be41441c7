-- uses: processed_corpus
SELECT row_id, account, retweet, hash_tags, user_mentions, clean_tweet AS tweet, labelled AS contain_keywords
FROM processed_corpus
WHERE labelled
