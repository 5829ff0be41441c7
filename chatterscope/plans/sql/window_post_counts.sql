-- uses: flagged_posts post_windows
SELECT window_end, window_end - INTERVAL 60 SECOND AS window_start,
    count(*) AS posts, count(*) FILTER (matching) AS matching_posts
FROM flagged_posts JOIN post_windows USING (post_id)
GROUP BY ALL
