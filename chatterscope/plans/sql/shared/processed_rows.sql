-- The stored and the crawled corpus after the corpus cleaner, with their lists parsed and their label.
-- uses: crawled_corpus keyword_patterns
WITH raw AS (
    SELECT 'stored' AS origin, row_id AS id, account, retweet, hash_tags, user_mentions, tweet FROM corpus_rows
    UNION ALL
    SELECT 'crawled', status_id, account, retweet, hash_tags, user_mentions, tweet FROM crawled_corpus
), stripped AS (
    SELECT *, coalesce(array_to_string(list_transform(
            list_filter(string_split(tweet, ' '), lambda piece: NOT contains(piece, 'https')),
            lambda piece: regexp_replace(piece, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')), ' '), '') AS text,
        list_transform([hash_tags, user_mentions], lambda written: CASE
            WHEN regexp_full_match(written, $$\[('[^'"\\]+'(, '[^'"\\]+')*)?\]$$)
            THEN regexp_extract_all(written, $$'([^']+)'$$, 1) END) AS lists
    FROM raw
), cleaned AS (
    SELECT origin, id, account, retweet, tweet, lists[1] AS tags, lists[2] AS mentions,
        CASE WHEN tweet IS NOT NULL THEN trim(regexp_replace(lower(replace(replace(replace(
            regexp_replace(text, '[@#.,!?:]', '', 'g'),
            chr(10), ' '), '%', ' percent '), '-', ' hyphen ')), ' +', ' ', 'g'), ' ') END AS clean_tweet
    FROM stripped
)
SELECT *,
    if(len(tags) = 0, '', array_to_string(list_sort(list_distinct(tags)), '|')) AS hash_tags,
    if(len(mentions) = 0, '', array_to_string(list_sort(list_distinct(mentions)), '|')) AS user_mentions,
    EXISTS (FROM keyword_patterns WHERE contains(clean_tweet, lower(keyword))) AS labelled
FROM cleaned
