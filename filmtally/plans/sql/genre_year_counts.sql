-- Distinct catalogue movies per (label, release year).
WITH t AS (SELECT DISTINCT movieId, title FROM movies),
     y AS (SELECT DISTINCT movieId, CAST(nullif(regexp_extract(title, '(?s).*\(([0-9]{4})\)', 1), '') AS INTEGER) AS year FROM t),
     g AS (SELECT DISTINCT movieId, genres FROM movies WHERE genres IS NOT NULL),
     b AS (SELECT DISTINCT movieId, unnest(string_split(genres, '|')) AS genre FROM g)
SELECT genre, year, count(DISTINCT movieId) AS numMovies FROM b JOIN y USING (movieId) GROUP BY genre, year
