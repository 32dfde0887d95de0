-- Messages of rejected bar feed batches with the first reason that applies.
WITH r AS (
  SELECT batch_id, seq,
    CASE WHEN symbol IS NULL THEN 'null_symbol' WHEN exchange IS NULL THEN 'null_exchange'
         WHEN datetime IS NULL THEN 'null_datetime' WHEN "interval" IS NULL THEN 'null_interval'
         WHEN volume IS NULL THEN 'null_volume' WHEN turnover IS NULL THEN 'null_turnover'
         WHEN open_interest IS NULL THEN 'null_open_interest' WHEN open_price IS NULL THEN 'null_open_price'
         WHEN high_price IS NULL THEN 'null_high_price' WHEN low_price IS NULL THEN 'null_low_price'
         WHEN close_price IS NULL THEN 'null_close_price'
         WHEN exchange NOT IN (SELECT exchange FROM venues) THEN 'unknown_exchange'
         WHEN "interval" NOT IN (SELECT "interval" FROM bar_periods) THEN 'unknown_interval' END AS reason
  FROM bar_feed)
SELECT DISTINCT batch_id, seq, coalesce(reason, 'batch_rejected') AS reason FROM r
WHERE batch_id IN (SELECT batch_id FROM r WHERE reason IS NOT NULL)
