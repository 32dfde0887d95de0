-- The tick overview listed after a rebuild from the stored ticks.
SELECT symbol, exchange, count, start_dt AS start, end_dt AS "end" FROM ({tick_series_summary}) s
