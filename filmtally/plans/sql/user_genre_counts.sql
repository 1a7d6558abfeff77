-- Label occurrences over the distinct catalogue movies each user rated.
WITH p AS (SELECT DISTINCT userId, movieId FROM ratings),
     g AS (SELECT DISTINCT movieId, genres FROM movies WHERE genres IS NOT NULL),
     b AS (SELECT movieId, unnest(string_split(genres, '|')) AS genre FROM g)
SELECT userId, genre, count(*) AS count FROM p JOIN b USING (movieId) GROUP BY userId, genre
