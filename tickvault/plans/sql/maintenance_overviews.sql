-- Both overviews after both feeds are saved and every series delete has run.
SELECT 'bar' AS kind, symbol, exchange, "interval", count, start_dt, end_dt
FROM ({bar_overview_after_save}) b
ANTI JOIN (SELECT * FROM series_deletes WHERE kind = 'bar') x USING (symbol, exchange, "interval")
UNION ALL
SELECT 'tick', symbol, exchange, NULL, count, start_dt, end_dt
FROM ({tick_overview_after_save}) t
ANTI JOIN (SELECT * FROM series_deletes WHERE kind = 'tick') x USING (symbol, exchange)
