-- Catalogue rows whose lower-case title is LIKE the pattern.
SELECT movieId, title, genres FROM movies WHERE lower(title) LIKE ${pattern}
