-- Tick overview after the save: touched series recounted from the stored ticks,
-- untouched overview rows copied.
WITH touched AS (SELECT DISTINCT symbol, exchange FROM ({accepted_tick_feed}) a),
stored AS ({stored_ticks_after_save})
SELECT s.symbol, s.exchange, count(*) AS count, min(s.datetime) AS start_dt, max(s.datetime) AS end_dt
FROM stored s JOIN touched t USING (symbol, exchange)
GROUP BY ALL
UNION ALL
SELECT o.* FROM tick_overview o ANTI JOIN touched t USING (symbol, exchange)
