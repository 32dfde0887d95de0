-- Stored bars after the save, one stock's earlier ones adjusted for a 2:1 split.
SELECT symbol, exchange, datetime, "interval", volume * ratio AS volume, turnover, open_interest,
       open_price / ratio AS open_price, high_price / ratio AS high_price,
       low_price / ratio AS low_price, close_price / ratio AS close_price
FROM (SELECT *, CASE WHEN symbol = '000001' AND exchange = 'ALPX' AND datetime < TIMESTAMP '2024-11-06'
                     THEN 2.0::DOUBLE ELSE 1.0::DOUBLE END AS ratio
      FROM ({stored_bars_after_save}) s) r
