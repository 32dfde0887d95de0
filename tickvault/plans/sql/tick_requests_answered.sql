-- Every tick range request paired with the stored ticks it covers.
SELECT r.request_id, d.* FROM range_requests r
JOIN tick_data d ON d.symbol = r.symbol AND d.exchange = r.exchange
                AND d.datetime BETWEEN r.start_dt AND r.end_dt
WHERE r.kind = 'tick'
