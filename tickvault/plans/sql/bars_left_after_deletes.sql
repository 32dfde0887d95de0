-- Stored bars of series no bar delete names.
SELECT d.* FROM bar_data d
ANTI JOIN (SELECT * FROM series_deletes WHERE kind = 'bar') x USING (symbol, exchange, "interval")
