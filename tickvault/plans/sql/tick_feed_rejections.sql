-- Messages of rejected tick feed batches with the first reason that applies.
WITH r AS (
  SELECT batch_id, seq,
    CASE WHEN symbol IS NULL THEN 'null_symbol' WHEN exchange IS NULL THEN 'null_exchange'
         WHEN datetime IS NULL THEN 'null_datetime' WHEN name IS NULL THEN 'null_name'
         WHEN volume IS NULL THEN 'null_volume' WHEN turnover IS NULL THEN 'null_turnover'
         WHEN open_interest IS NULL THEN 'null_open_interest' WHEN last_price IS NULL THEN 'null_last_price'
         WHEN last_volume IS NULL THEN 'null_last_volume' WHEN limit_up IS NULL THEN 'null_limit_up'
         WHEN limit_down IS NULL THEN 'null_limit_down' WHEN open_price IS NULL THEN 'null_open_price'
         WHEN high_price IS NULL THEN 'null_high_price' WHEN low_price IS NULL THEN 'null_low_price'
         WHEN pre_close IS NULL THEN 'null_pre_close' WHEN bid_price_1 IS NULL THEN 'null_bid_price_1'
         WHEN ask_price_1 IS NULL THEN 'null_ask_price_1' WHEN bid_volume_1 IS NULL THEN 'null_bid_volume_1'
         WHEN ask_volume_1 IS NULL THEN 'null_ask_volume_1'
         WHEN exchange NOT IN (SELECT exchange FROM venues) THEN 'unknown_exchange' END AS reason
  FROM tick_feed)
SELECT DISTINCT batch_id, seq, coalesce(reason, 'batch_rejected') AS reason FROM r
WHERE batch_id IN (SELECT batch_id FROM r WHERE reason IS NOT NULL)
