-- Runs of at least five stored ticks in a row with equal best bid and ask.
WITH t AS (
  SELECT symbol, exchange, datetime, bid_price_1, ask_price_1,
         row_number() OVER (PARTITION BY symbol, exchange ORDER BY datetime)
         - row_number() OVER (PARTITION BY symbol, exchange, bid_price_1, ask_price_1 ORDER BY datetime) AS run
  FROM ({stored_ticks_after_save}) s)
SELECT symbol, exchange, min(datetime) AS start_dt, max(datetime) AS end_dt, count(*) AS ticks, bid_price_1, ask_price_1
FROM t GROUP BY symbol, exchange, bid_price_1, ask_price_1, run HAVING count(*) >= 5
