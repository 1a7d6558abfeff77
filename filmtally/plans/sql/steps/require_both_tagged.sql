-- Tags rows of two different users, only when both have rows.
WITH r AS (SELECT userId, movieId, tag, "timestamp" FROM tags WHERE userId IN (${a}, ${b}))
SELECT * FROM r WHERE (SELECT count(DISTINCT userId) FROM r) = 2
