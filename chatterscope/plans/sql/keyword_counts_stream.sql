-- uses: posts post_keywords post_windows
SELECT window_end, keyword, count(*) AS posts, count(DISTINCT lower(account)) AS accounts
FROM posts JOIN post_keywords USING (post_id) JOIN post_windows USING (post_id)
GROUP BY ALL
