-- The texts of the feed and of the corpus after the live cleaner.
-- uses: flagged_posts strict_hits list_entries
SELECT origin, id, text, matching, coalesce(array_to_string(list_filter(
    list_transform(
        string_split(lower(replace(replace(replace(
            regexp_replace(replace(text, chr(10), ' '), '[@#.,!?:]', '', 'g'),
            '%', ' percent'), '/', ' slash '), '-', ' hyphen ')), ' '),
        lambda piece: regexp_replace(piece, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')),
    lambda piece: piece <> '' AND NOT starts_with(piece, 'https') AND NOT list_contains(stop_list, piece)
), ' '), '') AS clean_text
FROM (
    SELECT *, (SELECT coalesce(list(entry), []) FROM list_entries WHERE list_name = 'stopwords') AS stop_list
    FROM (
        SELECT 'feed' AS origin, post_id AS id, text, matching FROM flagged_posts
        UNION ALL
        SELECT 'corpus', row_id, tweet, true FROM corpus_rows WHERE row_id IN (SELECT row_id FROM strict_hits)
    )
)
