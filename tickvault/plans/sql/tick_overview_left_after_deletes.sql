-- Tick overview rows of series no tick delete names.
SELECT o.* FROM tick_overview o
ANTI JOIN (SELECT * FROM series_deletes WHERE kind = 'tick') x USING (symbol, exchange)
