-- One week of hourly bars of 000001 on ALPX, both bounds included, tagged DB.
SELECT *, 'DB' AS gateway_name FROM bar_data
WHERE symbol = '000001' AND exchange = 'ALPX' AND "interval" = '1h'
  AND datetime BETWEEN TIMESTAMP '2024-11-04 00:00:00' AND TIMESTAMP '2024-11-08 00:00:00'
ORDER BY datetime
