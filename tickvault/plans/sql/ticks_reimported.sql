-- Ticks after the named series are deleted and the tick feed is saved again.
WITH win AS ({latest_ticks})
SELECT * EXCLUDE (batch_id, seq, versions) FROM win
UNION ALL
SELECT d.* FROM tick_data d
ANTI JOIN (SELECT * FROM series_deletes WHERE kind = 'tick') x USING (symbol, exchange)
ANTI JOIN win USING (symbol, exchange, datetime)
