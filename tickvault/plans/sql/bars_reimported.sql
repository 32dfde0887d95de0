-- Bars after the named series are deleted and the bar feed is saved again.
WITH win AS ({latest_bars}),
kept AS (SELECT d.* FROM bar_data d
         ANTI JOIN (SELECT * FROM series_deletes WHERE kind = 'bar') x USING (symbol, exchange, "interval"))
SELECT symbol, exchange, datetime, "interval", volume, turnover, open_interest,
       open_price, high_price, low_price, close_price FROM win
UNION ALL
SELECT k.* FROM kept k ANTI JOIN win w USING (symbol, exchange, "interval", datetime)
