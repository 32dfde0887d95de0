-- The stored tick overview as listed (it is not empty here, so it is not rebuilt).
SELECT symbol, exchange, count, start_dt AS start, end_dt AS "end" FROM tick_overview
