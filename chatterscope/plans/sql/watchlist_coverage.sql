-- uses: fetches latest_statuses watched
SELECT account, account IN (SELECT account FROM watched) AS listed, coalesce(fetch_count, 0) AS fetches,
    coalesce(unusable, 0) AS unusable_fetches, coalesce(kept, 0) AS status_count, newest_at,
    greatest(kept - 1000, 0) AS over_limit
FROM watched
FULL JOIN (
    SELECT lower(account) AS account, count(*) AS fetch_count, count(*) - count(tweet) AS unusable
    FROM fetches
    GROUP BY 1
) USING (account)
LEFT JOIN (
    SELECT lower(account) AS account, count(*) AS kept, max(created_at) AS newest_at FROM latest_statuses GROUP BY 1
) USING (account)
