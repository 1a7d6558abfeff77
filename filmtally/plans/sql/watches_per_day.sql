-- Ratings rows and distinct raters per UTC day.
SELECT DATE '1970-01-01' + CAST(floor("timestamp" / 86400) AS INTEGER) AS day,
       count(*) AS watches, count(DISTINCT userId) AS raters
FROM ratings GROUP BY 1
