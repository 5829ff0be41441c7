-- uses: first_deliveries
WITH dues AS (
    SELECT post_id, received_at, (epoch_us(published_at) // 20000000 + unnest([1, 2, 3])) * 20000000 AS due
    FROM first_deliveries
    WHERE matching
), misses AS (
    SELECT grace_seconds, post_id, count(*) FILTER (epoch_us(received_at) >= due + grace_seconds * 1000000) AS missed
    FROM (SELECT unnest([0, 5, 10, 30, 60, 300]) AS grace_seconds) LEFT JOIN dues ON true
    GROUP BY ALL
)
SELECT grace_seconds, count(post_id) AS posts, count(*) FILTER (missed > 0) AS late_posts,
    count(*) FILTER (missed = 3) AS lost_posts, sum(missed) / nullif(3 * count(post_id), 0) AS missed_share
FROM misses
GROUP BY grace_seconds
