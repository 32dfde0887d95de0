-- Days of each series on which the exported tables and the store after maintenance differ.
WITH gone AS (SELECT DISTINCT kind, symbol, exchange, "interval" FROM series_deletes),
new_bars AS (SELECT * FROM ({stored_bars_after_save}) b
             ANTI JOIN (SELECT * FROM gone WHERE kind = 'bar') g USING (symbol, exchange, "interval")),
new_ticks AS (SELECT * FROM ({stored_ticks_after_save}) t
              ANTI JOIN (SELECT * FROM gone WHERE kind = 'tick') g USING (symbol, exchange)),
aligned AS (SELECT * FROM tick_data WHERE false UNION ALL BY NAME SELECT * FROM new_ticks),
keys AS (
  SELECT 'bar' AS kind, symbol, exchange, "interval", datetime, o IS NULL AS added, n IS NULL AS removed,
         o IS NOT NULL AND n IS NOT NULL AND o IS DISTINCT FROM n AS changed
  FROM (SELECT symbol, exchange, "interval", datetime, row(volume, turnover, open_interest, open_price, high_price, low_price, close_price) AS o FROM bar_data) a
  FULL JOIN (SELECT symbol, exchange, "interval", datetime, row(volume, turnover, open_interest, open_price, high_price, low_price, close_price) AS n FROM new_bars) b
  USING (symbol, exchange, "interval", datetime)
  UNION ALL
  SELECT 'tick', symbol, exchange, NULL, datetime, o IS NULL, n IS NULL, o IS NOT NULL AND n IS NOT NULL AND o IS DISTINCT FROM n
  FROM (SELECT symbol, exchange, datetime, d AS o FROM tick_data d) a
  FULL JOIN (SELECT symbol, exchange, datetime, d AS n FROM aligned d) b
  USING (symbol, exchange, datetime))
SELECT kind, symbol, exchange, "interval", datetime::DATE AS day, count(*) FILTER (added) AS added,
       count(*) FILTER (removed) AS removed, count(*) FILTER (changed) AS changed
FROM keys WHERE added OR removed OR changed GROUP BY ALL
