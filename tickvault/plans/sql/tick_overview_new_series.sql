-- Overview rows the save creates for touched tick series the overview did not list.
SELECT n.* FROM ({tick_overview_after_save}) n
SEMI JOIN (SELECT DISTINCT symbol, exchange FROM ({accepted_tick_feed}) a) t USING (symbol, exchange)
ANTI JOIN tick_overview o USING (symbol, exchange)
