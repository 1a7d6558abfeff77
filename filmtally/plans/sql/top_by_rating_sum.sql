-- The n catalogue movies with the largest score total.
WITH s AS (SELECT movieId, sum(score) AS sumRating
           FROM (SELECT movieId,
                        CASE WHEN regexp_full_match(rating, '[+-]?[0-9]+(\.[0-9]+)?')
                             THEN TRY_CAST(rating AS DOUBLE) END AS score
                 FROM ratings)
           GROUP BY movieId),
     t AS (SELECT DISTINCT movieId, title FROM movies)
SELECT title, sumRating FROM s JOIN t USING (movieId)
ORDER BY sumRating DESC NULLS LAST, movieId, title LIMIT ${n}
