-- Bar overview rows of series no bar delete names.
SELECT o.* FROM bar_overview o
ANTI JOIN (SELECT * FROM series_deletes WHERE kind = 'bar') x USING (symbol, exchange, "interval")
