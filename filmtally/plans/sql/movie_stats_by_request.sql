-- Mean score and score count of the movie, for every valid -search-movie-id request.
WITH v AS (SELECT request_id, TRY_CAST(trim(value, ' ') AS BIGINT) AS movieId FROM report_requests
           WHERE option = '-search-movie-id' AND regexp_full_match(value, ' *[+-]?[0-9]+ *')),
     s AS (SELECT movieId, count(score) AS c, sum(score) AS total
           FROM (SELECT movieId,
                        CASE WHEN regexp_full_match(rating, '[+-]?[0-9]+(\.[0-9]+)?')
                             THEN TRY_CAST(rating AS DOUBLE) END AS score FROM ratings)
           GROUP BY movieId),
     t AS (SELECT DISTINCT movieId, title FROM movies)
SELECT request_id, movieId, title,
       CASE WHEN c > 0 THEN sign(total) * floor((200 * abs(total) + c) / (2 * c)) / 100 END AS avgRating,
       c AS numWatched
FROM v JOIN s USING (movieId) JOIN t USING (movieId)
