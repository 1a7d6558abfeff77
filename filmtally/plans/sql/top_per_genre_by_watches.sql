-- For every label, its n most-watched catalogue movies, ranked without gaps.
WITH w AS (SELECT movieId, count(*) AS watches FROM ratings GROUP BY movieId),
     t AS (SELECT DISTINCT movieId, title FROM movies),
     g AS (SELECT DISTINCT movieId, genres FROM movies WHERE genres IS NOT NULL),
     b AS (SELECT DISTINCT movieId, unnest(string_split(genres, '|')) AS genre FROM g),
     x AS (SELECT genre, movieId, title, watches,
                  row_number() OVER (PARTITION BY genre ORDER BY watches DESC, movieId, title) AS rank
           FROM w JOIN t USING (movieId) JOIN b USING (movieId))
SELECT genre, CAST(rank AS INTEGER) AS rank, movieId, title, watches FROM x WHERE rank <= ${n}
