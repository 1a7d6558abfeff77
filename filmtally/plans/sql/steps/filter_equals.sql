-- Ratings rows of one movie.
SELECT userId, movieId, rating, "timestamp" FROM ratings WHERE movieId = ${movie}
