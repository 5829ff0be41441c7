-- Each row's distinct lower-cased hashtags and mentions.
-- uses: processed_corpus
SELECT row_id, lower(account) AS account, labelled, 'hashtag' AS kind, lower(unnest(tags)) AS name FROM processed_corpus
UNION
SELECT row_id, lower(account), labelled, 'mention', lower(unnest(mentions)) FROM processed_corpus
