-- Catalogue (movieId, title) rows whose movie has no ratings row.
SELECT DISTINCT movieId, title FROM movies WHERE movieId NOT IN (SELECT movieId FROM ratings)
