-- Distinct labels over the catalogue movies each user rated.
WITH g AS (SELECT DISTINCT movieId, genres FROM movies WHERE genres IS NOT NULL),
     b AS (SELECT movieId, unnest(string_split(genres, '|')) AS genre FROM g)
SELECT userId, count(DISTINCT genre) AS numOfGenres FROM ratings JOIN b USING (movieId) GROUP BY userId
