-- uses: kept_snapshots
SELECT run_id, entry.tweet AS tweet, count(DISTINCT window_end) AS snapshot_count, min(window_end) AS first_window_end,
    max(window_end) AS last_window_end, count(DISTINCT entry.cluster_id) AS cluster_count
FROM (SELECT run_id, window_end, unnest(clusters) AS entry FROM kept_snapshots)
WHERE entry.tweet IS NOT NULL
GROUP BY ALL
