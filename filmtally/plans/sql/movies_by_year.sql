-- Movies whose title contains the bracketed year, ordered by id as text.
SELECT DISTINCT movieId, title FROM movies WHERE contains(title, '(' || ${year} || ')')
ORDER BY CAST(movieId AS VARCHAR), title
