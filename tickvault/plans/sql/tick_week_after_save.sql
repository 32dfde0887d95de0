-- The tick week of 000001 on ALPX from the store after the tick feed is saved.
SELECT * FROM ({stored_ticks_after_save}) s
WHERE symbol = '000001' AND exchange = 'ALPX'
  AND datetime BETWEEN TIMESTAMP '2024-11-04 00:00:00' AND TIMESTAMP '2024-11-08 00:00:00'
ORDER BY datetime
