-- Count, first and last time of every stored bar series.
SELECT symbol, exchange, "interval", count(*) AS count, min(datetime) AS start_dt, max(datetime) AS end_dt
FROM bar_data GROUP BY ALL
