-- uses: first_deliveries post_keywords watched
SELECT message_id, post_id, received_at, account, text, string_agg(keyword, '|' ORDER BY keyword) AS found
FROM first_deliveries JOIN post_keywords USING (post_id)
WHERE lower(account) IN (SELECT account FROM watched)
GROUP BY ALL
