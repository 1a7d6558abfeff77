-- Distinct movies rows with each data-quality issue they have.
WITH r AS (SELECT movieId, title, genres, count(*) AS copies FROM movies GROUP BY movieId, title, genres),
     v AS (SELECT movieId, count(*) AS variants FROM r GROUP BY movieId),
     x AS (SELECT r.*, v.variants, string_split(genres, '|') AS labels FROM r JOIN v USING (movieId))
SELECT movieId, title, genres, 'repeated_row' AS issue FROM x WHERE copies > 1
UNION ALL SELECT movieId, title, genres, 'repeated_id' FROM x WHERE variants > 1
UNION ALL SELECT movieId, title, genres, 'no_year' FROM x WHERE NOT regexp_matches(title, '\([0-9]{4}\)')
UNION ALL SELECT movieId, title, genres, 'untrimmed_title' FROM x WHERE title LIKE ' %' OR title LIKE '% '
UNION ALL SELECT movieId, title, genres, 'no_genres' FROM x WHERE genres IS NULL OR genres = '(no genres listed)'
UNION ALL SELECT movieId, title, genres, 'repeated_label' FROM x WHERE len(labels) > len(list_distinct(labels))
