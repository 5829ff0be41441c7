-- uses: text_terms flagged_posts keyword_patterns
SELECT *, ((matching_posts + 1) / (SELECT count(*) + 2 FROM flagged_posts WHERE matching))
    / ((other_posts + 1) / (SELECT count(*) + 2 FROM flagged_posts WHERE NOT matching)) AS lift
FROM (
    SELECT term, count(DISTINCT id) FILTER (matching) AS matching_posts,
        count(DISTINCT id) FILTER (NOT matching) AS other_posts
    FROM text_terms
    WHERE origin = 'feed' AND term <> '' AND term NOT IN (SELECT lower(keyword) FROM keyword_patterns)
    GROUP BY term
)
WHERE matching_posts >= 5
