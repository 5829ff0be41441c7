-- The last write of each run and window, for both kinds of snapshot.
SELECT *, count(*) OVER (PARTITION BY kind, run_id, window_end) AS writes
FROM (
    SELECT *, make_timestamp(epoch_us(stored_at) // 20000000 * 20000000) AS window_end
    FROM (
        SELECT 'clusters' AS kind, * FROM cluster_snapshots
        UNION ALL BY NAME
        SELECT 'hashtags' AS kind, * FROM hashtag_snapshots
    )
)
QUALIFY row_number() OVER (PARTITION BY kind, run_id, window_end ORDER BY stored_at DESC, snapshot_id DESC) = 1
