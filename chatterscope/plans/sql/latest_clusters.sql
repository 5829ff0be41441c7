SELECT run_id, place::INT AS place, stored_at, entry.cluster_id::BIGINT AS cluster_id, entry.tweet AS tweet
FROM (
    SELECT run_id, stored_at, unnest(clusters) AS entry, generate_subscripts(clusters, 1) AS place
    FROM (
        SELECT * FROM cluster_snapshots
        QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY stored_at DESC, snapshot_id DESC) = 1
    )
)
