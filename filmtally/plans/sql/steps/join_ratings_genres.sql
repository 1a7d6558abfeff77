-- Distinct (user, movie) pairs with each label occurrence of the movie.
WITH p AS (SELECT DISTINCT userId, movieId FROM ratings),
     g AS (SELECT DISTINCT movieId, genres FROM movies WHERE genres IS NOT NULL),
     b AS (SELECT movieId, unnest(string_split(genres, '|')) AS genre FROM g)
SELECT movieId, userId, genre FROM p JOIN b USING (movieId)
