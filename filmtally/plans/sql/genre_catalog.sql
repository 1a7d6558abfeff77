-- Distinct catalogue movies per stored label.
WITH g AS (SELECT DISTINCT movieId, genres FROM movies WHERE genres IS NOT NULL),
     b AS (SELECT movieId, unnest(string_split(genres, '|')) AS genre FROM g)
SELECT genre, count(DISTINCT movieId) AS numMovies FROM b GROUP BY genre
