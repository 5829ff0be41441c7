-- uses: posts post_keywords
SELECT post_id, received_at, text, string_agg(keyword, '|' ORDER BY keyword) AS found
FROM posts JOIN post_keywords USING (post_id)
GROUP BY ALL
