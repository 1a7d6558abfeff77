-- Every ratings row with its parsed score.
SELECT userId, movieId,
       CASE WHEN regexp_full_match(rating, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(rating AS DOUBLE) END AS score,
       "timestamp"
FROM ratings
