-- For every release year, its n most-watched catalogue movies, ranked without gaps.
WITH w AS (SELECT movieId, count(*) AS watches FROM ratings GROUP BY movieId),
     t AS (SELECT DISTINCT movieId, title FROM movies),
     y AS (SELECT movieId, title, CAST(nullif(regexp_extract(title, '(?s).*\(([0-9]{4})\)', 1), '') AS INTEGER) AS year FROM t),
     x AS (SELECT year, movieId, title, watches,
                  row_number() OVER (PARTITION BY year ORDER BY watches DESC, movieId, title) AS rank
           FROM w JOIN y USING (movieId))
SELECT year, CAST(rank AS INTEGER) AS rank, movieId, title, watches FROM x WHERE rank <= ${n}
