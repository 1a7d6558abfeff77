-- One row per catalogue row and label occurrence.
SELECT movieId, unnest(string_split(genres, '|')) AS genre FROM movies WHERE genres IS NOT NULL
