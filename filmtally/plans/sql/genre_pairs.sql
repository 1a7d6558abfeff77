-- Distinct catalogue movies per unordered pair of different labels carried together.
WITH g AS (SELECT DISTINCT movieId, genres FROM movies WHERE genres IS NOT NULL),
     l AS (SELECT DISTINCT movieId, genres, unnest(string_split(genres, '|')) AS genre FROM g)
SELECT a.genre AS genre_a, b.genre AS genre_b, count(DISTINCT a.movieId) AS numMovies
FROM l a JOIN l b ON a.movieId = b.movieId AND a.genres = b.genres AND a.genre < b.genre
GROUP BY a.genre, b.genre
