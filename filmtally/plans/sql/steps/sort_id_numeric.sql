-- Distinct catalogue (movieId, title) ordered by id as a number.
SELECT DISTINCT movieId, title FROM movies ORDER BY movieId, title
