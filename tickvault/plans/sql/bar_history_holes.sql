-- Runs of expected times a series has no bar for, between its first and last bar.
WITH stored AS ({stored_bars_after_save}),
times AS (SELECT exchange, "interval", datetime, row_number() OVER (PARTITION BY exchange, "interval" ORDER BY datetime) AS n
          FROM (SELECT DISTINCT exchange, "interval", datetime FROM stored) t),
spans AS (SELECT symbol, exchange, "interval", min(datetime) AS first, max(datetime) AS last FROM stored GROUP BY ALL),
missing AS (SELECT s.symbol, t.* FROM spans s
            JOIN times t ON t.exchange = s.exchange AND t."interval" = s."interval" AND t.datetime BETWEEN s.first AND s.last
            ANTI JOIN stored b ON b.symbol = s.symbol AND b.exchange = t.exchange AND b."interval" = t."interval" AND b.datetime = t.datetime)
SELECT symbol, exchange, "interval", min(datetime) AS gap_start, max(datetime) AS gap_end, count(*) AS missing
FROM (SELECT *, n - row_number() OVER (PARTITION BY symbol, exchange, "interval" ORDER BY n) AS run FROM missing) m
GROUP BY symbol, exchange, "interval", run
