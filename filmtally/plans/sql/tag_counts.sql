-- Rows, users and movies per normalised tag (NFC, spaces trimmed, lower case).
WITH n AS (SELECT trim(nfc_normalize(tag), ' ') AS t, userId, movieId FROM tags WHERE tag IS NOT NULL)
SELECT lower(t) AS tag, count(*) AS numRows, count(DISTINCT userId) AS numUsers,
       count(DISTINCT movieId) AS numMovies
FROM n WHERE t <> '' GROUP BY lower(t)
