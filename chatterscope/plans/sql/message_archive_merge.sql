-- uses: posts
SELECT message_id, post_id, published_at, received_at, account, text,
    count(*) OVER message AS deliveries, max(received_at) OVER message AS last_received_at
FROM posts
WINDOW message AS (PARTITION BY message_id)
QUALIFY row_number() OVER (message ORDER BY received_at, post_id) = 1
