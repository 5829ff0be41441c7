-- uses: processed_corpus
SELECT row_id, account, retweet, hash_tags, user_mentions, clean_tweet AS tweet FROM processed_corpus
