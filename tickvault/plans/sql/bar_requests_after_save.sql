-- Every bar range request answered against the store after the bar feed is saved.
SELECT r.request_id, d.* FROM range_requests r
JOIN ({stored_bars_after_save}) d ON d.symbol = r.symbol AND d.exchange = r.exchange AND d."interval" = r."interval"
               AND d.datetime BETWEEN r.start_dt AND r.end_dt
WHERE r.kind = 'bar'
