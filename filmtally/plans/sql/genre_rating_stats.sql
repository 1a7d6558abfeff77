-- Mean score, score count and watches per label over ratings of catalogue movies.
WITH r AS (SELECT movieId,
                  CASE WHEN regexp_full_match(rating, '[+-]?[0-9]+(\.[0-9]+)?')
                       THEN TRY_CAST(rating AS DOUBLE) END AS score
           FROM ratings),
     g AS (SELECT DISTINCT movieId, genres FROM movies WHERE genres IS NOT NULL),
     b AS (SELECT DISTINCT movieId, unnest(string_split(genres, '|')) AS genre FROM g),
     s AS (SELECT genre, count(*) AS watches, count(score) AS c, sum(score) AS total
           FROM r JOIN b USING (movieId) GROUP BY genre)
SELECT genre,
       CASE WHEN c > 0 THEN sign(total) * floor((200 * abs(total) + c) / (2 * c)) / 100 END AS avgRating,
       c AS numWatched, watches
FROM s
