-- Per stored bar key and value column, the old and new value where the feed changed it.
WITH w AS ({latest_bars}),
pairs AS (
  SELECT d.symbol, d.exchange, d."interval", d.datetime,
         unnest([{'c': 'volume', 'o': d.volume, 'n': w.volume},
                 {'c': 'turnover', 'o': d.turnover, 'n': w.turnover},
                 {'c': 'open_interest', 'o': d.open_interest, 'n': w.open_interest},
                 {'c': 'open_price', 'o': d.open_price, 'n': w.open_price},
                 {'c': 'high_price', 'o': d.high_price, 'n': w.high_price},
                 {'c': 'low_price', 'o': d.low_price, 'n': w.low_price},
                 {'c': 'close_price', 'o': d.close_price, 'n': w.close_price}]) AS p
  FROM bar_data d JOIN w USING (symbol, exchange, "interval", datetime))
SELECT symbol, exchange, "interval", datetime, p.c AS column_name, p.o AS old_value, p.n AS new_value
FROM pairs WHERE p.o IS DISTINCT FROM p.n
