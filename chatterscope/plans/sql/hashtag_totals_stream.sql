-- uses: posts post_hashtags
SELECT name, count(*) AS occurrences, count(DISTINCT post_id) AS posts,
    min(received_at) AS first_seen, max(received_at) AS last_seen
FROM post_hashtags JOIN posts USING (post_id)
GROUP BY name
