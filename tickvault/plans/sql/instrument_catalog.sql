-- One line per instrument and exchange over bar and tick storage.
WITH b AS (SELECT symbol, exchange, list_sort(list(DISTINCT "interval")) AS intervals, count(*) AS bar_rows,
                  min(datetime) AS lo, max(datetime) AS hi FROM bar_data GROUP BY ALL),
     t AS (SELECT symbol, exchange, count(*) AS tick_rows, min(datetime) AS lo, max(datetime) AS hi FROM tick_data GROUP BY ALL)
SELECT coalesce(b.symbol, t.symbol) AS symbol, coalesce(b.exchange, t.exchange) AS exchange,
       coalesce(b.intervals, []::VARCHAR[]) AS intervals, coalesce(b.bar_rows, 0) AS bar_rows,
       coalesce(t.tick_rows, 0) AS tick_rows, least(b.lo, t.lo) AS first_dt, greatest(b.hi, t.hi) AS last_dt
FROM b FULL JOIN t ON b.symbol = t.symbol AND b.exchange = t.exchange
