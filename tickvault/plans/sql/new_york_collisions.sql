-- Stored keys of a UTC store that meet on one New York wall-clock time.
WITH k AS (
  SELECT 'bar' AS kind, symbol, exchange, "interval", datetime FROM bar_data
  UNION ALL SELECT 'tick', symbol, exchange, NULL, datetime FROM tick_data)
SELECT kind, symbol, exchange, "interval", timezone('America/New_York', timezone('UTC', datetime)) AS ny_datetime,
       count(*) AS keys, min(datetime) AS first_utc, max(datetime) AS last_utc
FROM k GROUP BY ALL HAVING count(*) >= 2
