-- Stored bars, with one-minute bars built from the ticks over them.
WITH minutes AS (
  SELECT symbol, exchange, date_trunc('minute', datetime) AS datetime, '1m' AS "interval",
         arg_max(volume, datetime) AS volume, arg_max(turnover, datetime) AS turnover,
         arg_max(open_interest, datetime) AS open_interest, arg_min(last_price, datetime) AS open_price,
         max(last_price) AS high_price, min(last_price) AS low_price, arg_max(last_price, datetime) AS close_price
  FROM tick_data GROUP BY symbol, exchange, date_trunc('minute', tick_data.datetime)),
built AS (
  SELECT * REPLACE (greatest(volume - coalesce(lag(volume) OVER earlier, 0), 0) AS volume,
                    greatest(turnover - coalesce(lag(turnover) OVER earlier, 0), 0) AS turnover)
  FROM minutes WINDOW earlier AS (PARTITION BY symbol, exchange, datetime::DATE ORDER BY datetime))
SELECT * FROM built
UNION ALL
SELECT d.* FROM bar_data d ANTI JOIN built USING (symbol, exchange, "interval", datetime)
