-- uses: kept_snapshots
SELECT run_id, window_end, snapshot_id, writes,
    coalesce(clusters::STRUCT(cluster_id BIGINT, tweet VARCHAR)[], []) AS clusters
FROM kept_snapshots
WHERE kind = 'clusters'
