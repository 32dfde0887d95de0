-- Count, first and last time of every stored tick series.
SELECT symbol, exchange, count(*) AS count, min(datetime) AS start_dt, max(datetime) AS end_dt
FROM tick_data GROUP BY ALL
