-- For every month but the first, the n catalogue movies whose watches rose most over the calendar month before.
WITH w AS (SELECT movieId, CAST(date_trunc('month', make_timestamp("timestamp" * 1000000)) AS DATE) AS month, count(*) AS watches
           FROM ratings GROUP BY ALL),
     r AS (SELECT w.movieId, w.month, w.watches, w.watches - coalesce(p.watches, 0) AS rise
           FROM w LEFT JOIN w AS p ON p.movieId = w.movieId AND p.month = CAST(w.month - INTERVAL 1 MONTH AS DATE)
           WHERE w.month > (SELECT min(month) FROM w)),
     t AS (SELECT DISTINCT movieId, title FROM movies),
     x AS (SELECT month, row_number() OVER (PARTITION BY month ORDER BY rise DESC, movieId, title) AS rank, movieId, title, watches, rise
           FROM r JOIN t USING (movieId) WHERE rise > 0)
SELECT month, CAST(rank AS INTEGER) AS rank, movieId, title, watches, rise FROM x WHERE rank <= ${n}
