-- Tags rows and distinct tagged movies per user.
SELECT userId, count(*) AS numTags, count(DISTINCT movieId) AS numMovies FROM tags GROUP BY userId
