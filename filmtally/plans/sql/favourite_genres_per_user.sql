-- Each user's most frequent labels over the distinct catalogue movies they rated, ties kept.
WITH p AS (SELECT DISTINCT userId, movieId FROM ratings),
     g AS (SELECT DISTINCT movieId, genres FROM movies WHERE genres IS NOT NULL),
     b AS (SELECT movieId, unnest(string_split(genres, '|')) AS genre FROM g),
     c AS (SELECT userId, genre, count(*) AS n FROM p JOIN b USING (movieId) GROUP BY userId, genre)
SELECT userId, genre AS genres, n AS count FROM c
WHERE n = (SELECT max(n) FROM c c2 WHERE c2.userId = c.userId)
