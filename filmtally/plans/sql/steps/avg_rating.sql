-- Exact mean score per movieId.
SELECT movieId, avg(CASE WHEN regexp_full_match(rating, '[+-]?[0-9]+(\.[0-9]+)?')
                         THEN TRY_CAST(rating AS DOUBLE) END) AS avgRating
FROM ratings GROUP BY movieId
