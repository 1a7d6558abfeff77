-- Ratings rows per user, named numOfMovies.
SELECT userId, count(*) AS numOfMovies FROM ratings GROUP BY userId
