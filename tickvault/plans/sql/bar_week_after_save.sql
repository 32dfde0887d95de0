-- The hourly bar week of 000001 on ALPX from the store after the bar feed is saved.
SELECT * FROM ({stored_bars_after_save}) s
WHERE symbol = '000001' AND exchange = 'ALPX' AND "interval" = '1h'
  AND datetime BETWEEN TIMESTAMP '2024-11-04 00:00:00' AND TIMESTAMP '2024-11-08 00:00:00'
ORDER BY datetime
