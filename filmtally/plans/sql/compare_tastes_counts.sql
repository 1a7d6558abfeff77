-- Tags rows of the two users, zero included, in argument order.
WITH p AS (SELECT * FROM (VALUES (0, ${a}), (1, ${b})) AS p(pos, userId)),
     c AS (SELECT userId, count(*) AS n FROM tags WHERE userId IN (${a}, ${b}) GROUP BY userId)
SELECT userId, coalesce(n, 0) AS numTags FROM p LEFT JOIN c USING (userId) ORDER BY pos
