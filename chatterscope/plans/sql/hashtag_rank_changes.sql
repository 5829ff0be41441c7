-- uses: kept_snapshots listed_hashtags
WITH successors AS (
    SELECT run_id, window_end, lead(window_end) OVER (PARTITION BY run_id ORDER BY window_end) AS next_end
    FROM kept_snapshots
    WHERE kind = 'hashtags'
), earlier AS (
    SELECT run_id, next_end AS window_end, name, place AS previous_place
    FROM listed_hashtags JOIN successors USING (run_id, window_end)
    WHERE next_end IS NOT NULL
)
SELECT run_id, window_end, name, place, previous_place, CASE
    WHEN previous_place IS NULL THEN 'new'
    WHEN place IS NULL THEN 'gone'
    WHEN place < previous_place THEN 'up'
    WHEN place > previous_place THEN 'down'
    ELSE 'same' END AS movement
FROM listed_hashtags FULL JOIN earlier USING (run_id, window_end, name)
