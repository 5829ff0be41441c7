-- Every fetch with its resolved text, which is null if the fetch is not usable.
SELECT status_id, account, created_at, fetched_at,
    (doc ->> '$.retweeted_status.full_text') IS NOT NULL AS retweet,
    coalesce(doc ->> '$.entities.hashtags[*].text', []) AS hash_tags,
    coalesce(doc ->> '$.entities.user_mentions[*].screen_name', []) AS user_mentions,
    coalesce(doc ->> '$.retweeted_status.full_text', doc ->> '$.full_text') AS tweet
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM statuses)
