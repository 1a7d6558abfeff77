-- The labels carried by the most catalogue movies, ties kept.
WITH g AS (SELECT DISTINCT movieId, genres FROM movies WHERE genres IS NOT NULL),
     b AS (SELECT DISTINCT movieId, unnest(string_split(genres, '|')) AS genre FROM g),
     c AS (SELECT genre, count(*) AS numMovies FROM b GROUP BY genre)
SELECT genre, numMovies FROM c WHERE numMovies = (SELECT max(numMovies) FROM c) ORDER BY genre
