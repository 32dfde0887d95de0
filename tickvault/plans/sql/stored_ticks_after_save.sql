-- Stored ticks after the tick feed is saved: the latest accepted message per key
-- replaces the stored row whole; other stored rows stay.
WITH win AS ({latest_ticks})
SELECT * EXCLUDE (batch_id, seq, versions) FROM win
UNION ALL
SELECT d.* FROM tick_data d
WHERE NOT EXISTS (SELECT 1 FROM win w WHERE w.symbol = d.symbol AND w.exchange = d.exchange
                  AND w.datetime = d.datetime)
