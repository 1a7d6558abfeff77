-- Per-movie watches, score count and score total, with titles.
WITH s AS (SELECT movieId, count(*) AS watches, count(score) AS numWatched, sum(score) AS sumRating
           FROM (SELECT movieId,
                        CASE WHEN regexp_full_match(rating, '[+-]?[0-9]+(\.[0-9]+)?')
                             THEN TRY_CAST(rating AS DOUBLE) END AS score FROM ratings)
           GROUP BY movieId)
SELECT movieId, watches, numWatched, sumRating, title
FROM s JOIN (SELECT DISTINCT movieId, title FROM movies) t USING (movieId)
