-- Ratings rows and distinct genre labels of rated catalogue movies, per listed user.
WITH r AS (SELECT userId, movieId FROM ratings WHERE userId IN (${users})),
     g AS (SELECT DISTINCT movieId, genres FROM movies WHERE genres IS NOT NULL),
     b AS (SELECT movieId, unnest(string_split(genres, '|')) AS genre FROM g),
     a AS (SELECT userId, count(*) AS numOfMovies FROM r GROUP BY userId),
     c AS (SELECT userId, count(DISTINCT genre) AS numOfGenres FROM r JOIN b USING (movieId) GROUP BY userId)
SELECT userId, numOfMovies, numOfGenres FROM a JOIN c USING (userId) ORDER BY userId
