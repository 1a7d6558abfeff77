-- Every tagging user's non-null tags as a sorted list.
SELECT userId, coalesce(list_sort(list(tag) FILTER (WHERE tag IS NOT NULL)), []) AS tags FROM tags GROUP BY userId
