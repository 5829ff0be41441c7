-- uses: processed_corpus
SELECT row_number() OVER (ORDER BY accounts DESC, retweets DESC, tweet)::INT AS place, *
FROM (
    SELECT tweet, count(DISTINCT lower(account)) AS accounts, count(*) AS retweets
    FROM processed_corpus
    WHERE retweet AND labelled
    GROUP BY tweet
)
QUALIFY place <= 100
