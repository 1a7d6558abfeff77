-- Ratings reduced to userId and movieId.
SELECT userId, movieId FROM ratings
