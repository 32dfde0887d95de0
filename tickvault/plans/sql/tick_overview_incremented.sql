-- Tick overview updated from the new keys alone.
WITH acc AS ({accepted_tick_feed}),
newkeys AS (SELECT DISTINCT symbol, exchange, datetime FROM acc a
            ANTI JOIN tick_data d USING (symbol, exchange, datetime)),
delta AS (SELECT symbol, exchange, count(*) AS n, min(datetime) AS lo, max(datetime) AS hi
          FROM newkeys GROUP BY ALL),
unlisted AS (SELECT DISTINCT symbol, exchange FROM acc ANTI JOIN tick_overview USING (symbol, exchange)),
stored AS ({stored_ticks_after_save})
SELECT o.symbol, o.exchange, o.count + coalesce(d.n, 0) AS count,
       CASE WHEN d.lo IS NULL OR o.start_dt <= d.lo THEN o.start_dt ELSE d.lo END AS start_dt,
       CASE WHEN d.hi IS NULL OR o.end_dt >= d.hi THEN o.end_dt ELSE d.hi END AS end_dt
FROM tick_overview o LEFT JOIN delta d USING (symbol, exchange)
UNION ALL
SELECT s.symbol, s.exchange, count(*), min(s.datetime), max(s.datetime)
FROM stored s JOIN unlisted u USING (symbol, exchange) GROUP BY ALL
