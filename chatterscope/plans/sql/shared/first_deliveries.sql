-- uses: flagged_posts
SELECT * FROM flagged_posts QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY received_at, post_id) = 1
