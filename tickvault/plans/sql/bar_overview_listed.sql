-- The stored bar overview as listed (it is not empty here, so it is not rebuilt).
SELECT symbol, exchange, "interval", count, start_dt AS start, end_dt AS "end" FROM bar_overview
