-- Tags rows of one user followed by those of another.
SELECT userId, movieId, tag, "timestamp" FROM tags WHERE userId = ${a}
UNION ALL
SELECT userId, movieId, tag, "timestamp" FROM tags WHERE userId = ${b}
