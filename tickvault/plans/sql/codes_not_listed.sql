-- Exchange and interval codes that the code lists lack, with their row counts.
WITH x AS (
  SELECT 'bar_feed' AS table_name, 'exchange' AS column_name, exchange AS code FROM bar_feed
  UNION ALL SELECT 'tick_feed', 'exchange', exchange FROM tick_feed
  UNION ALL SELECT 'bar_data', 'exchange', exchange FROM bar_data
  UNION ALL SELECT 'tick_data', 'exchange', exchange FROM tick_data
  UNION ALL SELECT 'bar_overview', 'exchange', exchange FROM bar_overview
  UNION ALL SELECT 'tick_overview', 'exchange', exchange FROM tick_overview),
y AS (
  SELECT 'bar_feed' AS table_name, 'interval' AS column_name, "interval" AS code FROM bar_feed
  UNION ALL SELECT 'bar_data', 'interval', "interval" FROM bar_data
  UNION ALL SELECT 'bar_overview', 'interval', "interval" FROM bar_overview)
SELECT table_name, column_name, code, count(*) AS rows FROM x
WHERE code IS NOT NULL AND code NOT IN (SELECT exchange FROM venues) GROUP BY ALL
UNION ALL
SELECT table_name, column_name, code, count(*) FROM y
WHERE code IS NOT NULL AND code NOT IN (SELECT "interval" FROM bar_periods) GROUP BY ALL
