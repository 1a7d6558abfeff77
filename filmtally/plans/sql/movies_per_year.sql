-- Distinct catalogue movies per release year, null year included.
WITH t AS (SELECT DISTINCT movieId, title FROM movies),
     y AS (SELECT movieId, CAST(nullif(regexp_extract(title, '(?s).*\(([0-9]{4})\)', 1), '') AS INTEGER) AS year FROM t)
SELECT year, count(DISTINCT movieId) AS numMovies FROM y GROUP BY year
