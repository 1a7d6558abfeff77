-- Users of each cohort (month of the first ratings row) who rated in each later month.
WITH m AS (SELECT DISTINCT userId, CAST(date_trunc('month', make_timestamp("timestamp" * 1000000)) AS DATE) AS month FROM ratings),
     c AS (SELECT userId, month, min(month) OVER (PARTITION BY userId) AS cohort FROM m)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS monthsLater, count(*) AS users
FROM c GROUP BY ALL
