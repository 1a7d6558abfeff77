-- Ratings rows per parsed score, null score included.
SELECT CASE WHEN regexp_full_match(rating, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(rating AS DOUBLE) END AS score,
       count(*) AS numRows
FROM ratings GROUP BY 1
