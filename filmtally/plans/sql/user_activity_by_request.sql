-- Ratings rows and distinct labels per user, for every valid -search-user-id request.
WITH q AS (SELECT request_id, string_split(value, ',') AS items FROM report_requests
           WHERE option = '-search-user-id'),
     v AS (SELECT request_id, items FROM q
           WHERE list_bool_and(list_transform(items, lambda x: regexp_full_match(x, ' *[+-]?[0-9]+ *')))),
     u AS (SELECT DISTINCT request_id, TRY_CAST(trim(unnest(items), ' ') AS BIGINT) AS userId FROM v),
     r AS (SELECT request_id, userId, movieId FROM u JOIN ratings USING (userId)),
     g AS (SELECT DISTINCT movieId, genres FROM movies WHERE genres IS NOT NULL),
     b AS (SELECT movieId, unnest(string_split(genres, '|')) AS genre FROM g),
     a AS (SELECT request_id, userId, count(*) AS numOfMovies FROM r GROUP BY request_id, userId),
     c AS (SELECT request_id, userId, count(DISTINCT genre) AS numOfGenres
           FROM r JOIN b USING (movieId) GROUP BY request_id, userId)
SELECT request_id, userId, numOfMovies, numOfGenres FROM a JOIN c USING (request_id, userId)
