-- Ratings rows of the listed users.
SELECT userId, movieId, rating, "timestamp" FROM ratings WHERE userId IN (${users})
