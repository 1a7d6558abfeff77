-- Movies that received both of two different normalised tags.
WITH n AS (SELECT DISTINCT movieId, lower(trim(nfc_normalize(tag), ' ')) AS t FROM tags WHERE trim(tag, ' ') <> '')
SELECT a.t AS tag_a, b.t AS tag_b, count(*) AS numMovies
FROM n a JOIN n b ON a.movieId = b.movieId AND a.t < b.t GROUP BY ALL
