SELECT row_number() OVER (ORDER BY stored_at DESC, snapshot_id DESC)::INT AS recency,
    snapshot_id, run_id, stored_at, hashtags
FROM hashtag_snapshots
QUALIFY recency <= 5
