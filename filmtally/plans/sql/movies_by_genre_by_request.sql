-- Movies carrying a requested label (whole, case ignored), for every -search-genre request.
WITH a AS (SELECT DISTINCT request_id, lower(unnest(string_split(value, ','))) AS key FROM report_requests
           WHERE option = '-search-genre'),
     r AS (SELECT DISTINCT movieId, title, genres FROM movies WHERE genres IS NOT NULL),
     l AS (SELECT movieId, title, unnest(string_split(genres, '|')) AS genre FROM r)
SELECT request_id, genre, movieId, title FROM l JOIN a ON lower(l.genre) = a.key
