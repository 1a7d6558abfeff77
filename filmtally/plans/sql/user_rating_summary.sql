-- Per user: rows, scores, mean score, distinct movies and first and last rating time (UTC).
WITH r AS (SELECT userId, movieId, "timestamp",
                  CASE WHEN regexp_full_match(rating, '[+-]?[0-9]+(\.[0-9]+)?')
                       THEN TRY_CAST(rating AS DOUBLE) END AS score
           FROM ratings),
     s AS (SELECT userId, count(*) AS numRows, count(score) AS c, sum(score) AS total,
                  count(DISTINCT movieId) AS distinctMovies, min("timestamp") AS f, max("timestamp") AS l
           FROM r GROUP BY userId)
SELECT userId, numRows, c AS numScores,
       CASE WHEN c > 0 THEN sign(total) * floor((200 * abs(total) + c) / (2 * c)) / 100 END AS avgRating,
       distinctMovies, make_timestamp(f * 1000000) AS firstAt, make_timestamp(l * 1000000) AS lastAt
FROM s
