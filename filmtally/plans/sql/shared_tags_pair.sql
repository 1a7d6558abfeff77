-- Tag texts used by both users, with each user's row count.
WITH c AS (SELECT tag, count(*) FILTER (WHERE userId = ${a}) AS countA,
                       count(*) FILTER (WHERE userId = ${b}) AS countB
           FROM tags WHERE userId IN (${a}, ${b}) AND tag IS NOT NULL GROUP BY tag)
SELECT tag, countA, countB FROM c WHERE countA > 0 AND countB > 0
