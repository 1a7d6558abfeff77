-- Ratings rows per movieId.
SELECT movieId, count(*) AS count FROM ratings GROUP BY movieId
