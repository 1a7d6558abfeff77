-- Exact titles held by more than one movie id.
SELECT title, count(DISTINCT movieId) AS numIds FROM movies GROUP BY title HAVING count(DISTINCT movieId) > 1
