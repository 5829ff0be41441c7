-- uses: corpus_entities watched
SELECT name AS candidate, count(*) AS mention_rows, count(DISTINCT account) AS mentioned_by
FROM corpus_entities
WHERE kind = 'mention' AND labelled
    AND account IN (SELECT account FROM watched) AND name NOT IN (SELECT account FROM watched)
GROUP BY name
