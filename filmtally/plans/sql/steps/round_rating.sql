-- Mean score per movieId rounded to two places, halves away from zero.
WITH s AS (SELECT movieId, count(score) AS c, sum(score) AS total
           FROM (SELECT movieId,
                        CASE WHEN regexp_full_match(rating, '[+-]?[0-9]+(\.[0-9]+)?')
                             THEN TRY_CAST(rating AS DOUBLE) END AS score FROM ratings)
           GROUP BY movieId)
SELECT movieId, CASE WHEN c > 0 THEN sign(total) * floor((200 * abs(total) + c) / (2 * c)) / 100 END AS avgRating
FROM s
