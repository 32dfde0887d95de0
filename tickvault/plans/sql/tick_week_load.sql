-- One week of ticks of 000001 on ALPX, both bounds included, tagged DB.
SELECT *, 'DB' AS gateway_name FROM tick_data
WHERE symbol = '000001' AND exchange = 'ALPX'
  AND datetime BETWEEN TIMESTAMP '2024-10-21 00:00:00' AND TIMESTAMP '2024-10-25 00:00:00'
ORDER BY datetime
