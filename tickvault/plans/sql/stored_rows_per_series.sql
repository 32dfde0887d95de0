-- Stored rows per bar series and per tick series.
SELECT 'bar' AS kind, symbol, exchange, "interval", count(*) AS rows FROM bar_data GROUP BY ALL
UNION ALL
SELECT 'tick', symbol, exchange, NULL, count(*) FROM tick_data GROUP BY ALL
