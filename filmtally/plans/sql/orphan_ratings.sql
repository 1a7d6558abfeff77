-- Rated movie ids missing from the catalogue, with their rows and distinct raters.
SELECT movieId, count(*) AS numRows, count(DISTINCT userId) AS numUsers FROM ratings
WHERE movieId NOT IN (SELECT movieId FROM movies) GROUP BY movieId
