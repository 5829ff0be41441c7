-- The three windows of every post.
-- uses: posts
SELECT post_id, make_timestamp((epoch_us(received_at) // 20000000 + unnest([1, 2, 3])) * 20000000) AS window_end
FROM posts
