-- Each name of a kept hashtag snapshot, with its first place and its greatest count.
-- uses: kept_snapshots
SELECT run_id, window_end, entry.name AS name, min(place)::INT AS place, max(entry.occurrences) AS occurrences
FROM (
    SELECT run_id, window_end, unnest(hashtags) AS entry, generate_subscripts(hashtags, 1) AS place FROM kept_snapshots
)
WHERE entry.name IS NOT NULL
GROUP BY ALL
