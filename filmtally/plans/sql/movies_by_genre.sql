-- Movies carrying any requested label (whole label, case ignored), under the label as stored.
WITH r AS (SELECT DISTINCT movieId, title, genres FROM movies WHERE genres IS NOT NULL),
     l AS (SELECT movieId, title, unnest(string_split(genres, '|')) AS genre FROM r)
SELECT genre, movieId, title FROM l WHERE lower(genre) IN (${genres}) ORDER BY genre, movieId, title
