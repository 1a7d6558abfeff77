-- (userId, movieId) pairs with two or more rows: distinct scores and time span.
WITH r AS (SELECT userId, movieId, "timestamp",
                  CASE WHEN regexp_full_match(rating, '[+-]?[0-9]+(\.[0-9]+)?')
                       THEN TRY_CAST(rating AS DOUBLE) END AS score
           FROM ratings)
SELECT userId, movieId, count(*) AS numRows, count(DISTINCT score) AS numScores,
       min("timestamp") AS firstAt, max("timestamp") AS lastAt
FROM r GROUP BY userId, movieId HAVING count(*) > 1
