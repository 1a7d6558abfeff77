-- Favourite labels of every valid favourite-genre request, as a pooled group per request.
WITH q AS (SELECT request_id, string_split(value, ',') AS items FROM report_requests
           WHERE option = '-find-favourite-genre'),
     v AS (SELECT request_id, items FROM q
           WHERE list_bool_and(list_transform(items, lambda x: regexp_full_match(x, ' *[+-]?[0-9]+ *')))),
     u AS (SELECT DISTINCT request_id, TRY_CAST(trim(unnest(items), ' ') AS BIGINT) AS userId FROM v),
     m AS (SELECT DISTINCT request_id, movieId FROM u JOIN ratings USING (userId)),
     g AS (SELECT DISTINCT movieId, genres FROM movies WHERE genres IS NOT NULL),
     b AS (SELECT movieId, unnest(string_split(genres, '|')) AS genre FROM g),
     c AS (SELECT request_id, genre, count(*) AS n FROM m JOIN b USING (movieId) GROUP BY request_id, genre)
SELECT request_id, genre AS genres, n AS count FROM c
WHERE n = (SELECT max(n) FROM c c2 WHERE c2.request_id = c.request_id)
