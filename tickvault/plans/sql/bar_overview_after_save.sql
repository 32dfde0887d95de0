-- Bar overview after the save: touched series recounted from the stored bars,
-- untouched overview rows copied.
WITH touched AS (SELECT DISTINCT symbol, exchange, "interval" FROM ({accepted_bar_feed}) a),
stored AS ({stored_bars_after_save})
SELECT s.symbol, s.exchange, s."interval", count(*) AS count, min(s.datetime) AS start_dt, max(s.datetime) AS end_dt
FROM stored s JOIN touched t USING (symbol, exchange, "interval")
GROUP BY ALL
UNION ALL
SELECT o.* FROM bar_overview o ANTI JOIN touched t USING (symbol, exchange, "interval")
