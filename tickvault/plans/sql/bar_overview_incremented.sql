-- Bar overview updated from the new keys alone: listed series add their new keys
-- and widen their bounds; unlisted touched series are counted after the save.
WITH acc AS ({accepted_bar_feed}),
newkeys AS (SELECT DISTINCT symbol, exchange, "interval", datetime FROM acc a
            ANTI JOIN bar_data d USING (symbol, exchange, "interval", datetime)),
delta AS (SELECT symbol, exchange, "interval", count(*) AS n, min(datetime) AS lo, max(datetime) AS hi
          FROM newkeys GROUP BY ALL),
unlisted AS (SELECT DISTINCT symbol, exchange, "interval" FROM acc ANTI JOIN bar_overview USING (symbol, exchange, "interval")),
stored AS ({stored_bars_after_save})
SELECT o.symbol, o.exchange, o."interval", o.count + coalesce(d.n, 0) AS count,
       CASE WHEN d.lo IS NULL OR o.start_dt <= d.lo THEN o.start_dt ELSE d.lo END AS start_dt,
       CASE WHEN d.hi IS NULL OR o.end_dt >= d.hi THEN o.end_dt ELSE d.hi END AS end_dt
FROM bar_overview o LEFT JOIN delta d USING (symbol, exchange, "interval")
UNION ALL
SELECT s.symbol, s.exchange, s."interval", count(*), min(s.datetime), max(s.datetime)
FROM stored s JOIN unlisted u USING (symbol, exchange, "interval") GROUP BY ALL
