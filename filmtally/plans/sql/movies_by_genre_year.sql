-- Movies carrying a label (case ignored) whose title holds the bracketed year.
WITH r AS (SELECT DISTINCT movieId, title, genres FROM movies
           WHERE genres IS NOT NULL AND contains(title, '(' || ${year} || ')')),
     l AS (SELECT movieId, title, unnest(string_split(genres, '|')) AS genre FROM r)
SELECT genre, movieId, title FROM l WHERE lower(genre) = lower(${genre}) ORDER BY genre, movieId, title
