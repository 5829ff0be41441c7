-- uses: first_deliveries
SELECT make_timestamp(minute) AS minute_start, count(*) AS message_count, count(*) FILTER (matching) AS matching_count,
    count(*) FILTER (epoch_us(received_at) >= minute + 70000000) AS late_count
FROM (SELECT *, epoch_us(published_at) // 60000000 * 60000000 AS minute FROM first_deliveries)
GROUP BY minute
