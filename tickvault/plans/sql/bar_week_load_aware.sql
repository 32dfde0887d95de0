-- The bar week load with bounds given as instants at UTC+08:00.
SELECT *, 'DB' AS gateway_name FROM bar_data
WHERE symbol = '000001' AND exchange = 'ALPX' AND "interval" = '1h'
  AND datetime BETWEEN timezone('UTC', TIMESTAMPTZ '2024-11-04 09:00:00+08:00')
                   AND timezone('UTC', TIMESTAMPTZ '2024-11-08 08:00:00+08:00')
ORDER BY datetime
