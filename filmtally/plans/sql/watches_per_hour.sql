-- Ratings rows per UTC hour of day and ISO weekday (1 Monday .. 7 Sunday).
SELECT CAST(floor((("timestamp" % 86400 + 86400) % 86400) / 3600) AS INTEGER) AS hour,
       CAST(((floor("timestamp" / 86400) + 3) % 7 + 7) % 7 + 1 AS INTEGER) AS weekday,
       count(*) AS watches
FROM ratings GROUP BY 1, 2
