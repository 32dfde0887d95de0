-- Bar series where the stored overview and the stored bars disagree.
WITH a AS ({bar_series_summary})
SELECT coalesce(o.symbol, a.symbol) AS symbol, coalesce(o.exchange, a.exchange) AS exchange,
       coalesce(o."interval", a."interval") AS "interval",
       CASE WHEN o.symbol IS NULL THEN 'missing_row' WHEN a.symbol IS NULL THEN 'orphan_row' ELSE 'wrong_values' END AS issue,
       o.count AS stored_count, o.start_dt AS stored_start, o.end_dt AS stored_end,
       a.count AS actual_count, a.start_dt AS actual_start, a.end_dt AS actual_end
FROM bar_overview o FULL JOIN a ON o.symbol = a.symbol AND o.exchange = a.exchange AND o."interval" = a."interval"
WHERE o.symbol IS NULL OR a.symbol IS NULL
   OR o.count <> a.count OR o.start_dt <> a.start_dt OR o.end_dt <> a.end_dt
