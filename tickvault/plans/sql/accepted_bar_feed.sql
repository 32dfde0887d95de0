-- Accepted bar feed messages in store time (UTC wall clock), one row per message.
SELECT DISTINCT f.batch_id, f.seq, f.symbol, f.exchange,
       timezone('UTC', f.datetime) AS datetime, f."interval",
       f.volume, f.turnover, f.open_interest, f.open_price, f.high_price, f.low_price, f.close_price
FROM bar_feed f
WHERE f.batch_id NOT IN (
  SELECT batch_id FROM bar_feed
  WHERE symbol IS NULL OR exchange IS NULL OR datetime IS NULL OR "interval" IS NULL
     OR volume IS NULL OR turnover IS NULL OR open_interest IS NULL OR open_price IS NULL
     OR high_price IS NULL OR low_price IS NULL OR close_price IS NULL
     OR exchange NOT IN (SELECT exchange FROM venues)
     OR "interval" NOT IN (SELECT "interval" FROM bar_periods))
