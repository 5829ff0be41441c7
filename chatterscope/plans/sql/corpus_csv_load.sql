WITH split AS (
    SELECT record_id, file_name, CASE
        WHEN regexp_full_match(csv_text || ',', '(("([^"]|"")*"|[^",\r\n]*),){5}') THEN list_transform(
            regexp_extract_all(csv_text || ',', '("([^"]|"")*"|[^",\r\n]*),', 1),
            lambda field: nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), ''))
        END AS fields
    FROM csv_records
), judged AS (
    SELECT *, CASE
        WHEN fields IS NULL THEN 'malformed'
        WHEN fields = ['account', 'retweet', 'hash_tags', 'user_mentions', 'tweet'] THEN 'header'
        WHEN lower(fields[2]) IN ('true', 'false') THEN 'ok'
        ELSE 'bad_flag' END AS outcome, if(outcome = 'ok', fields, NULL) AS good
    FROM split
)
SELECT record_id, file_name, outcome, good[1] AS account, lower(good[2]) = 'true' AS retweet,
    good[3] AS hash_tags, good[4] AS user_mentions, good[5] AS tweet
FROM judged
