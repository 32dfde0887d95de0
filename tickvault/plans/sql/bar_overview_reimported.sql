-- Bar overview after deletes and the re-import: touched series recounted, other
-- rows kept unless their series was deleted.
WITH touched AS (SELECT DISTINCT symbol, exchange, "interval" FROM ({accepted_bar_feed}) a),
stored AS ({bars_reimported})
SELECT symbol, exchange, "interval", count(*) AS count, min(datetime) AS start_dt, max(datetime) AS end_dt
FROM stored JOIN touched USING (symbol, exchange, "interval")
GROUP BY ALL
UNION ALL
SELECT o.* FROM bar_overview o
ANTI JOIN touched USING (symbol, exchange, "interval")
ANTI JOIN (SELECT * FROM series_deletes WHERE kind = 'bar') x USING (symbol, exchange, "interval")
