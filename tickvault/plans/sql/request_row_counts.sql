-- Stored rows each range request would return.
SELECT r.request_id, r.kind,
  CASE r.kind
    WHEN 'bar' THEN (SELECT count(*) FROM bar_data d WHERE d.symbol = r.symbol AND d.exchange = r.exchange
                     AND d."interval" = r."interval" AND d.datetime BETWEEN r.start_dt AND r.end_dt)
    WHEN 'tick' THEN (SELECT count(*) FROM tick_data d WHERE d.symbol = r.symbol AND d.exchange = r.exchange
                      AND d.datetime BETWEEN r.start_dt AND r.end_dt)
    ELSE 0 END AS rows
FROM range_requests r
