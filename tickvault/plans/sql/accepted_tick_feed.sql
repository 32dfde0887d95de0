-- Accepted tick feed messages in store time (UTC wall clock), one row per message.
SELECT DISTINCT * EXCLUDE (received_at) REPLACE (timezone('UTC', datetime) AS datetime)
FROM tick_feed
WHERE batch_id NOT IN (
  SELECT batch_id FROM tick_feed
  WHERE symbol IS NULL OR exchange IS NULL OR datetime IS NULL OR name IS NULL
     OR volume IS NULL OR turnover IS NULL OR open_interest IS NULL OR last_price IS NULL
     OR last_volume IS NULL OR limit_up IS NULL OR limit_down IS NULL OR open_price IS NULL
     OR high_price IS NULL OR low_price IS NULL OR pre_close IS NULL
     OR bid_price_1 IS NULL OR ask_price_1 IS NULL OR bid_volume_1 IS NULL OR ask_volume_1 IS NULL
     OR exchange NOT IN (SELECT exchange FROM venues))
