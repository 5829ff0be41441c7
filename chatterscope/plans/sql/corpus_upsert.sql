-- uses: processed_rows fetches
SELECT status_id, latest.account, latest.retweet, clean_tweet AS tweet, labelled AS contain_keywords,
    min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM processed_rows latest JOIN fetches ON id = status_id
WHERE origin = 'crawled' AND fetches.tweet IS NOT NULL
GROUP BY ALL
