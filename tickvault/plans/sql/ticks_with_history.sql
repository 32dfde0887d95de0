-- The latest fed ticks under an imported history, which wins where both have a key.
WITH history AS (SELECT * FROM tick_data SEMI JOIN venues USING (exchange))
SELECT d.* FROM tick_data d SEMI JOIN venues USING (exchange)
UNION ALL
SELECT * EXCLUDE (batch_id, seq, versions) FROM ({latest_ticks}) w
ANTI JOIN history USING (symbol, exchange, datetime)
