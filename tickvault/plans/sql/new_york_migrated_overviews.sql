-- Both overviews of a UTC store moved to New York wall-clock time: per series, the distinct
-- New York keys its rows map to (keys meeting in the fall-back hour merge) and their bounds.
WITH k AS (
  SELECT 'bar' AS kind, symbol, exchange, "interval", timezone('America/New_York', timezone('UTC', datetime)) AS ny FROM bar_data
  UNION ALL
  SELECT 'tick', symbol, exchange, NULL, timezone('America/New_York', timezone('UTC', datetime)) FROM tick_data)
SELECT kind, symbol, exchange, "interval", count(DISTINCT ny) AS count, min(ny) AS start_dt, max(ny) AS end_dt
FROM k GROUP BY ALL
