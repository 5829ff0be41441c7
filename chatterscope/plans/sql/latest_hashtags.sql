SELECT place::INT AS place, stored_at, entry.name AS name, entry.occurrences AS occurrences,
    entry.name || ' (' || entry.occurrences || ')' AS item
FROM (
    SELECT stored_at, unnest(hashtags) AS entry, generate_subscripts(hashtags, 1) AS place
    FROM (SELECT * FROM hashtag_snapshots ORDER BY stored_at DESC, snapshot_id DESC LIMIT 1)
)
