-- Every series of the ticks stored after the feed, recounted.
SELECT symbol, exchange, count(*) AS count, min(datetime) AS start_dt, max(datetime) AS end_dt
FROM ({stored_ticks_after_save}) s GROUP BY ALL
