-- The n catalogue movies with the most ratings rows.
WITH s AS (SELECT movieId, count(*) AS n FROM ratings GROUP BY movieId),
     t AS (SELECT DISTINCT movieId, title FROM movies)
SELECT title, n AS count FROM s JOIN t USING (movieId) ORDER BY n DESC, movieId, title LIMIT ${n}
