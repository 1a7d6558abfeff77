-- Distinct catalogue (movieId, title) ordered by id as text.
SELECT DISTINCT movieId, title FROM movies ORDER BY CAST(movieId AS VARCHAR), title
