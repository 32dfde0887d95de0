-- The last stored tick of every series at or before one moment.
SELECT *, 'DB' AS gateway_name FROM tick_data
WHERE datetime <= TIMESTAMP '2024-10-23 05:00:00'
QUALIFY row_number() OVER (PARTITION BY symbol, exchange ORDER BY datetime DESC) = 1
