-- Stored labels matching one of the lower-case arguments.
WITH g AS (SELECT DISTINCT movieId, genres FROM movies WHERE genres IS NOT NULL),
     b AS (SELECT movieId, unnest(string_split(genres, '|')) AS genre FROM g)
SELECT DISTINCT genre FROM b WHERE lower(genre) IN (${genres})
