-- The trimmed, non-blank lines of the three word lists.
SELECT * FROM (
    SELECT list_name, line_id, regexp_replace(line_text, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS entry
    FROM (
        SELECT 'keywords' AS list_name, * FROM keywords
        UNION ALL SELECT 'stopwords', * FROM stopwords
        UNION ALL SELECT 'watchlist', * FROM watchlist
    )
)
WHERE entry <> ''
