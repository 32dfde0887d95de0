-- Per bar feed batch: accepted or not, and the distinct keys it inserted and replaced.
WITH acc AS ({accepted_bar_feed}),
bk AS (SELECT DISTINCT batch_id, symbol, exchange, "interval", datetime FROM acc),
firsts AS (SELECT symbol, exchange, "interval", datetime, min(batch_id) AS first_batch FROM bk GROUP BY ALL),
cnt AS (
  SELECT bk.batch_id,
         sum(CASE WHEN bk.batch_id = f.first_batch AND d.symbol IS NULL THEN 1 ELSE 0 END) AS inserted,
         count(*) AS n
  FROM bk JOIN firsts f USING (symbol, exchange, "interval", datetime)
  LEFT JOIN bar_data d USING (symbol, exchange, "interval", datetime)
  GROUP BY bk.batch_id),
meta AS (
  SELECT batch_id, count(DISTINCT seq) AS messages,
         count(DISTINCT CASE WHEN symbol IS NOT NULL AND exchange IS NOT NULL AND "interval" IS NOT NULL
                             THEN symbol || chr(1) || exchange || chr(1) || "interval" END) AS series,
         max(received_at) AS received_at
  FROM bar_feed GROUP BY batch_id)
SELECT m.batch_id, m.batch_id IN (SELECT batch_id FROM acc) AS accepted, m.messages, m.series, m.received_at,
       coalesce(c.inserted, 0) AS inserted, coalesce(c.n - c.inserted, 0) AS replaced
FROM meta m LEFT JOIN cnt c USING (batch_id)
