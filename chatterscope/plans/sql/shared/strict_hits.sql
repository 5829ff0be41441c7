-- uses: keyword_patterns
SELECT row_id, keyword
FROM corpus_rows JOIN keyword_patterns ON CASE WHEN contains(tweet, keyword) THEN regexp_matches(tweet, pattern) END
