-- Every tagging user's non-null tags joined in code-point order.
SELECT userId, coalesce(string_agg(tag, ', ' ORDER BY tag), '') AS movieTastes FROM tags GROUP BY userId
