-- One row per distinct (movieId, genres) and label occurrence.
WITH g AS (SELECT DISTINCT movieId, genres FROM movies WHERE genres IS NOT NULL)
SELECT movieId, unnest(string_split(genres, '|')) AS genre FROM g
