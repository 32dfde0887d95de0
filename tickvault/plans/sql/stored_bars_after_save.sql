-- Stored bars after the bar feed is saved: the latest accepted message per key
-- replaces the stored row; other stored rows stay.
WITH win AS ({latest_bars})
SELECT symbol, exchange, datetime, "interval", volume, turnover, open_interest,
       open_price, high_price, low_price, close_price FROM win
UNION ALL
SELECT d.* FROM bar_data d
WHERE NOT EXISTS (SELECT 1 FROM win w WHERE w.symbol = d.symbol AND w.exchange = d.exchange
                  AND w."interval" = d."interval" AND w.datetime = d.datetime)
