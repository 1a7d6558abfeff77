-- The n movieIds with most ratings rows.
SELECT movieId, count(*) AS count FROM ratings GROUP BY movieId ORDER BY count DESC, movieId LIMIT ${n}
