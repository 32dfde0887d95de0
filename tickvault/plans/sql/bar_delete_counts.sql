-- Rows removed by each bar delete: the first delete of a series (by requested_at,
-- then delete_id) removes all its rows, later ones none.
SELECT x.delete_id, x.symbol, x.exchange, x."interval",
       CASE WHEN x.rn = 1 THEN coalesce(c.n, 0) ELSE 0 END AS removed
FROM (SELECT *, row_number() OVER (PARTITION BY symbol, exchange, "interval" ORDER BY requested_at, delete_id) AS rn
      FROM series_deletes WHERE kind = 'bar') x
LEFT JOIN (SELECT symbol, exchange, "interval", count(*) AS n FROM bar_data GROUP BY ALL) c
  USING (symbol, exchange, "interval")
