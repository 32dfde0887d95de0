-- Every bar range request paired with the stored bars it covers.
SELECT r.request_id, d.* FROM range_requests r
JOIN bar_data d ON d.symbol = r.symbol AND d.exchange = r.exchange AND d."interval" = r."interval"
               AND d.datetime BETWEEN r.start_dt AND r.end_dt
WHERE r.kind = 'bar'
