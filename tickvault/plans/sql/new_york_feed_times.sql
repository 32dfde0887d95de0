-- Feed instants of both feeds as New York wall-clock times.
SELECT DISTINCT 'bar' AS feed, batch_id, seq, timezone('America/New_York', datetime) AS store_datetime
FROM bar_feed WHERE datetime IS NOT NULL
UNION ALL
SELECT DISTINCT 'tick', batch_id, seq, timezone('America/New_York', datetime)
FROM tick_feed WHERE datetime IS NOT NULL
