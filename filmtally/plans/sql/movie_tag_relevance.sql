-- Share of a movie's taggers who gave it a tag, times the logarithm of the tag's rarity.
WITH n AS (SELECT DISTINCT movieId, userId, lower(trim(nfc_normalize(tag), ' ')) AS tag FROM tags WHERE trim(tag, ' ') <> ''),
     g AS (SELECT movieId, tag, count(*) AS taggers FROM n GROUP BY ALL),
     p AS (SELECT movieId, count(DISTINCT userId) AS people FROM n GROUP BY ALL),
     t AS (SELECT tag, count(*) AS movies FROM g GROUP BY ALL)
SELECT movieId, tag, taggers, taggers / people * ln((SELECT count(*) FROM p) / t.movies) AS relevance
FROM g JOIN p USING (movieId) JOIN t USING (tag)
