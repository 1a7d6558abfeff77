-- Every ratings row with each distinct title of its movie.
SELECT r.movieId, r.userId, r.rating, r."timestamp", t.title
FROM ratings r JOIN (SELECT DISTINCT movieId, title FROM movies) t USING (movieId)
