-- Every version of every bar: the stored row, and each accepted batch's last message per key.
WITH v AS (
  SELECT symbol, exchange, "interval", datetime, volume, turnover, open_interest, open_price, high_price, low_price,
         close_price, NULL::BIGINT AS known_from, NULL::TIMESTAMPTZ AS received_at
  FROM bar_data
  UNION ALL
  SELECT a.symbol, a.exchange, a."interval", a.datetime, a.volume, a.turnover, a.open_interest, a.open_price, a.high_price,
         a.low_price, a.close_price, a.batch_id, f.received_at
  FROM ({accepted_bar_feed}) a
  JOIN (SELECT DISTINCT batch_id, seq, received_at FROM bar_feed) f USING (batch_id, seq)
  QUALIFY row_number() OVER (PARTITION BY a.symbol, a.exchange, a."interval", a.datetime, a.batch_id ORDER BY a.seq DESC) = 1)
SELECT *, lead(known_from) OVER (PARTITION BY symbol, exchange, "interval", datetime ORDER BY known_from NULLS FIRST) AS known_until
FROM v
