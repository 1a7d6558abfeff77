-- Each (userId, movieId)'s row with the greatest timestamp, then greatest rating text (null lowest).
SELECT userId, movieId, rating, "timestamp" FROM (
  SELECT *, row_number() OVER (PARTITION BY userId, movieId
                               ORDER BY "timestamp" DESC, rating DESC NULLS LAST) AS rn
  FROM ratings) WHERE rn = 1
