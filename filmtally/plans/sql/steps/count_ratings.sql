-- Non-null scores per movieId.
SELECT movieId, count(CASE WHEN regexp_full_match(rating, '[+-]?[0-9]+(\.[0-9]+)?') THEN 1 END) AS numWatched
FROM ratings GROUP BY movieId
