-- All statuses as raw corpus rows, and whether each is among the newest of a watched account.
-- uses: latest_statuses watched
SELECT status_id, account, retweet,
    if(len(hash_tags) = 0, '[]', $$['$$ || array_to_string(hash_tags, $$', '$$) || $$']$$) AS hash_tags,
    if(len(user_mentions) = 0, '[]', $$['$$ || array_to_string(user_mentions, $$', '$$) || $$']$$) AS user_mentions,
    tweet,
    lower(account) IN (SELECT account FROM watched)
        AND row_number() OVER (PARTITION BY lower(account) ORDER BY created_at DESC, status_id DESC) <= 1000 AS kept
FROM latest_statuses
