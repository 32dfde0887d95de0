-- Accepted tick feed messages projected onto the stored tick columns.
SELECT * FROM ({accepted_tick_feed}) a
