-- Stored ticks far from the median price of their series and day.
WITH t AS (SELECT symbol, exchange, datetime, last_price, datetime::DATE AS day FROM ({stored_ticks_after_save}) s),
m AS (SELECT *, median(last_price) OVER (PARTITION BY symbol, exchange, day) AS median_price FROM t),
d AS (SELECT *, median(abs(last_price - median_price)) OVER (PARTITION BY symbol, exchange, day) AS median_deviation FROM m)
SELECT symbol, exchange, datetime, last_price, median_price, median_deviation FROM d
WHERE abs(last_price - median_price) > 8.9 * median_deviation + 1e-9 * abs(median_price)
  AND abs(last_price - median_price) > 0.01 * abs(median_price) + 1e-9 * abs(median_price)
