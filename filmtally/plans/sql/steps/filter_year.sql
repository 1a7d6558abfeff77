-- Catalogue rows whose title contains the bracketed year.
SELECT movieId, title, genres FROM movies WHERE contains(title, '(' || ${year} || ')')
