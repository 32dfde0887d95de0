-- Stored ticks of series no tick delete names.
SELECT d.* FROM tick_data d
ANTI JOIN (SELECT * FROM series_deletes WHERE kind = 'tick') x USING (symbol, exchange)
