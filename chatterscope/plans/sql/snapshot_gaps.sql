-- uses: kept_snapshots
SELECT *, date_diff('second', last_before, first_after) // 20 - 1 AS missed_windows
FROM (
    SELECT kind, run_id, lag(window_end) OVER (PARTITION BY kind, run_id ORDER BY window_end) AS last_before,
        window_end AS first_after
    FROM kept_snapshots
)
WHERE missed_windows > 0
