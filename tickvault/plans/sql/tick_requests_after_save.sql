-- Every tick range request answered against the store after the tick feed is saved.
SELECT r.request_id, d.* FROM range_requests r
JOIN ({stored_ticks_after_save}) d ON d.symbol = r.symbol AND d.exchange = r.exchange
                AND d.datetime BETWEEN r.start_dt AND r.end_dt
WHERE r.kind = 'tick'
