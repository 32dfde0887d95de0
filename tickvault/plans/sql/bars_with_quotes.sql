-- Every stored bar with the latest stored tick before it, after both feeds were saved.
SELECT b.symbol, b.exchange, b."interval", b.datetime, t.datetime AS quote_dt, t.last_price, t.bid_price_1, t.ask_price_1,
       t.bid_volume_1, t.ask_volume_1
FROM ({stored_bars_after_save}) b
ASOF LEFT JOIN ({stored_ticks_after_save}) t
  ON b.symbol = t.symbol AND b.exchange = t.exchange AND b.datetime > t.datetime
