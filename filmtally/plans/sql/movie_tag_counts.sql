-- Tags rows, distinct taggers and distinct texts per tagged movie.
SELECT movieId, count(*) AS numTags, count(DISTINCT userId) AS numTaggers, count(DISTINCT tag) AS numTexts
FROM tags GROUP BY movieId
