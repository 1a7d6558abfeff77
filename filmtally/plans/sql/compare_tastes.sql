-- The tags of two users, each joined in code-point order, one row per user in argument order.
WITH p AS (SELECT * FROM (VALUES (0, ${a}), (1, ${b})) AS p(pos, userId)),
     t AS (SELECT userId, coalesce(string_agg(tag, ', ' ORDER BY tag), '') AS movieTastes
           FROM tags WHERE userId IN (${a}, ${b}) GROUP BY userId),
     j AS (SELECT pos, userId, movieTastes FROM p JOIN t USING (userId))
SELECT userId, movieTastes FROM j WHERE (SELECT count(*) FROM j) = 2 ORDER BY pos
