-- Stored bar times read as New York wall clock, as epoch microseconds; a repeated
-- reading takes the earlier instant.
SELECT symbol, exchange, "interval", datetime,
       least(epoch_us(timezone('America/New_York', datetime)),
             epoch_us(timezone('America/New_York', datetime - INTERVAL 1 HOUR)) + 3600000000) AS epoch_micros
FROM bar_data
