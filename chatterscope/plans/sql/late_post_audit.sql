-- uses: first_deliveries
SELECT post_id, message_id, (epoch_us(received_at) - epoch_us(published_at)) // 1000 AS lag_ms,
    count(*)::INT AS missed_windows, make_timestamp(min(due)) AS first_missed_end
FROM (SELECT *, (epoch_us(published_at) // 20000000 + unnest([1, 2, 3])) * 20000000 AS due FROM first_deliveries)
WHERE matching AND epoch_us(received_at) >= due + 10000000
GROUP BY ALL
