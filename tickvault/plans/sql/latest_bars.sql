-- The accepted bar message with the greatest (batch_id, seq) per key, with the
-- number of distinct messages that carried the key.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER w AS rn, count(*) OVER (PARTITION BY symbol, exchange, "interval", datetime) AS versions
  FROM ({accepted_bar_feed}) a
  WINDOW w AS (PARTITION BY symbol, exchange, "interval", datetime ORDER BY batch_id DESC, seq DESC))
WHERE rn = 1
