-- uses: posts keyword_patterns
SELECT post_id, keyword
FROM posts JOIN keyword_patterns ON CASE WHEN contains(text, keyword) THEN regexp_matches(text, pattern) END
