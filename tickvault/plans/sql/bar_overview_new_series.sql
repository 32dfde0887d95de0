-- Overview rows the save creates for touched bar series the overview did not list.
SELECT n.* FROM ({bar_overview_after_save}) n
SEMI JOIN (SELECT DISTINCT symbol, exchange, "interval" FROM ({accepted_bar_feed}) a) t USING (symbol, exchange, "interval")
ANTI JOIN bar_overview o USING (symbol, exchange, "interval")
