-- uses: posts
SELECT post_id, received_at, account, text, valid_utf8 FROM posts
