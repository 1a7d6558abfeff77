-- Quarantined ratings rows, each with the first reason that applies.
WITH d AS (SELECT userId, movieId, rating, "timestamp", count(*) AS copies
           FROM ratings GROUP BY userId, movieId, rating, "timestamp"),
     k AS (SELECT DISTINCT movieId, true AS known FROM movies),
     c AS (SELECT d.*,
                  CASE WHEN rating IS NULL THEN 'no_score'
                       WHEN NOT regexp_full_match(rating, '[+-]?[0-9]+(\.[0-9]+)?') THEN 'not_a_number'
                       WHEN NOT (TRY_CAST(rating AS DOUBLE) BETWEEN 0.5 AND 5.0
                                 AND TRY_CAST(rating AS DOUBLE) * 2 = floor(TRY_CAST(rating AS DOUBLE) * 2))
                            THEN 'off_scale'
                       WHEN known IS NULL THEN 'unknown_movie' END AS reason
           FROM d LEFT JOIN k USING (movieId))
SELECT userId, movieId, rating, "timestamp", 'repeat' AS reason
FROM (SELECT *, unnest(range(copies - 1)) AS i FROM c)
UNION ALL
SELECT userId, movieId, rating, "timestamp", reason FROM c WHERE reason IS NOT NULL
