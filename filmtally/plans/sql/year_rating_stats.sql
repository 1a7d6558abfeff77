-- Mean score, score count and watches per release year over ratings of catalogue movies.
WITH r AS (SELECT movieId,
                  CASE WHEN regexp_full_match(rating, '[+-]?[0-9]+(\.[0-9]+)?')
                       THEN TRY_CAST(rating AS DOUBLE) END AS score
           FROM ratings),
     t AS (SELECT DISTINCT movieId, title FROM movies),
     y AS (SELECT DISTINCT movieId, CAST(nullif(regexp_extract(title, '(?s).*\(([0-9]{4})\)', 1), '') AS INTEGER) AS year FROM t),
     s AS (SELECT year, count(*) AS watches, count(score) AS c, sum(score) AS total
           FROM r JOIN y USING (movieId) GROUP BY year)
SELECT year,
       CASE WHEN c > 0 THEN sign(total) * floor((200 * abs(total) + c) / (2 * c)) / 100 END AS avgRating,
       c AS numWatched, watches
FROM s
