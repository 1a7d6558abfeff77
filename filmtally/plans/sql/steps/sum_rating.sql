-- Score total per movieId.
SELECT movieId, sum(CASE WHEN regexp_full_match(rating, '[+-]?[0-9]+(\.[0-9]+)?')
                         THEN TRY_CAST(rating AS DOUBLE) END) AS sumRating
FROM ratings GROUP BY movieId
