-- The bar overview listed after a rebuild from the stored bars.
SELECT symbol, exchange, "interval", count, start_dt AS start, end_dt AS "end" FROM ({bar_series_summary}) s
