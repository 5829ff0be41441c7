-- uses: posts post_keywords
SELECT *, post_id IN (SELECT post_id FROM post_keywords) AS matching FROM posts
