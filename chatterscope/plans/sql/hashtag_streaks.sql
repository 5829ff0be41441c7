-- uses: listed_hashtags
SELECT run_id, name, min(window_end) AS first_window_end, max(window_end) AS last_window_end,
    count(*) AS snapshot_count, max(occurrences) AS peak_occurrences
FROM (
    SELECT *,
        epoch_us(window_end) // 20000000 - row_number() OVER (PARTITION BY run_id, name ORDER BY window_end) AS spell
    FROM listed_hashtags
)
GROUP BY run_id, name, spell
