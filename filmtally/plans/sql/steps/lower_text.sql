-- Every catalogue row with its lower-cased title.
SELECT movieId, lower(title) AS title FROM movies
