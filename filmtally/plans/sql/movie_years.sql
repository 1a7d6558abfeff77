-- The release year of every distinct (movieId, title): the last bracketed four-digit year.
WITH t AS (SELECT DISTINCT movieId, title FROM movies)
SELECT movieId, title,
       CAST(nullif(regexp_extract(title, '(?s).*\(([0-9]{4})\)', 1), '') AS INTEGER) AS year
FROM t
