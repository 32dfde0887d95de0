-- Every series of the bars stored after the feed, recounted.
SELECT symbol, exchange, "interval", count(*) AS count, min(datetime) AS start_dt, max(datetime) AS end_dt
FROM ({stored_bars_after_save}) s GROUP BY ALL
