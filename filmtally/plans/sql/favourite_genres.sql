-- The most frequent labels over the distinct catalogue movies rated by a pooled group, ties kept.
WITH m AS (SELECT DISTINCT movieId FROM ratings WHERE userId IN (${users})),
     g AS (SELECT DISTINCT movieId, genres FROM movies WHERE genres IS NOT NULL),
     b AS (SELECT movieId, unnest(string_split(genres, '|')) AS genre FROM g),
     c AS (SELECT genre, count(*) AS n FROM b WHERE movieId IN (SELECT movieId FROM m) GROUP BY genre)
SELECT genre AS genres, n AS count FROM c WHERE n = (SELECT max(n) FROM c) ORDER BY genre
