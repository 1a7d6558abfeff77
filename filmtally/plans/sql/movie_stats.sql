-- Mean score (two places, halves away from zero) and score count of the listed movies.
WITH s AS (SELECT movieId, count(score) AS c, sum(score) AS total
           FROM (SELECT movieId,
                        CASE WHEN regexp_full_match(rating, '[+-]?[0-9]+(\.[0-9]+)?')
                             THEN TRY_CAST(rating AS DOUBLE) END AS score
                 FROM ratings WHERE movieId IN (${movies}))
           GROUP BY movieId),
     t AS (SELECT DISTINCT movieId, title FROM movies)
SELECT movieId, title,
       CASE WHEN c > 0 THEN sign(total) * floor((200 * abs(total) + c) / (2 * c)) / 100 END AS avgRating,
       c AS numWatched
FROM s JOIN t USING (movieId) ORDER BY movieId, title
