-- Rows removed by each tick delete.
SELECT x.delete_id, x.symbol, x.exchange,
       CASE WHEN x.rn = 1 THEN coalesce(c.n, 0) ELSE 0 END AS removed
FROM (SELECT *, row_number() OVER (PARTITION BY symbol, exchange ORDER BY requested_at, delete_id) AS rn
      FROM series_deletes WHERE kind = 'tick') x
LEFT JOIN (SELECT symbol, exchange, count(*) AS n FROM tick_data GROUP BY ALL) c USING (symbol, exchange)
