-- Bridge rows of catalogue movies that any listed user rated.
WITH g AS (SELECT DISTINCT movieId, genres FROM movies WHERE genres IS NOT NULL),
     b AS (SELECT movieId, unnest(string_split(genres, '|')) AS genre FROM g)
SELECT movieId, genre FROM b WHERE movieId IN (SELECT movieId FROM ratings WHERE userId IN (${users}))
