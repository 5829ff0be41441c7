-- uses: post_hashtags post_keywords
WITH tags AS (
    SELECT *, count(*) OVER (PARTITION BY name) AS tagged
    FROM (SELECT DISTINCT * FROM post_hashtags WHERE post_id IN (SELECT post_id FROM post_keywords))
)
SELECT a.name AS name_a, b.name AS name_b, count(*) AS posts,
    count(*) * (SELECT count(DISTINCT post_id) FROM post_keywords) / (a.tagged * b.tagged) AS lift
FROM tags a JOIN tags b ON a.post_id = b.post_id AND a.name < b.name
GROUP BY a.name, b.name, a.tagged, b.tagged
