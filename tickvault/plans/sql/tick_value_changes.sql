-- Per stored tick key the feed changed, the names of the value columns that differ.
WITH w AS ({latest_ticks})
SELECT * FROM (
  SELECT d.symbol, d.exchange, d.datetime,
    list_filter([
        CASE WHEN d.name IS DISTINCT FROM w.name THEN 'name' END,
        CASE WHEN d.volume IS DISTINCT FROM w.volume THEN 'volume' END,
        CASE WHEN d.turnover IS DISTINCT FROM w.turnover THEN 'turnover' END,
        CASE WHEN d.open_interest IS DISTINCT FROM w.open_interest THEN 'open_interest' END,
        CASE WHEN d.last_price IS DISTINCT FROM w.last_price THEN 'last_price' END,
        CASE WHEN d.last_volume IS DISTINCT FROM w.last_volume THEN 'last_volume' END,
        CASE WHEN d.limit_up IS DISTINCT FROM w.limit_up THEN 'limit_up' END,
        CASE WHEN d.limit_down IS DISTINCT FROM w.limit_down THEN 'limit_down' END,
        CASE WHEN d.open_price IS DISTINCT FROM w.open_price THEN 'open_price' END,
        CASE WHEN d.high_price IS DISTINCT FROM w.high_price THEN 'high_price' END,
        CASE WHEN d.low_price IS DISTINCT FROM w.low_price THEN 'low_price' END,
        CASE WHEN d.pre_close IS DISTINCT FROM w.pre_close THEN 'pre_close' END,
        CASE WHEN d.bid_price_1 IS DISTINCT FROM w.bid_price_1 THEN 'bid_price_1' END,
        CASE WHEN d.bid_price_2 IS DISTINCT FROM w.bid_price_2 THEN 'bid_price_2' END,
        CASE WHEN d.bid_price_3 IS DISTINCT FROM w.bid_price_3 THEN 'bid_price_3' END,
        CASE WHEN d.bid_price_4 IS DISTINCT FROM w.bid_price_4 THEN 'bid_price_4' END,
        CASE WHEN d.bid_price_5 IS DISTINCT FROM w.bid_price_5 THEN 'bid_price_5' END,
        CASE WHEN d.ask_price_1 IS DISTINCT FROM w.ask_price_1 THEN 'ask_price_1' END,
        CASE WHEN d.ask_price_2 IS DISTINCT FROM w.ask_price_2 THEN 'ask_price_2' END,
        CASE WHEN d.ask_price_3 IS DISTINCT FROM w.ask_price_3 THEN 'ask_price_3' END,
        CASE WHEN d.ask_price_4 IS DISTINCT FROM w.ask_price_4 THEN 'ask_price_4' END,
        CASE WHEN d.ask_price_5 IS DISTINCT FROM w.ask_price_5 THEN 'ask_price_5' END,
        CASE WHEN d.bid_volume_1 IS DISTINCT FROM w.bid_volume_1 THEN 'bid_volume_1' END,
        CASE WHEN d.bid_volume_2 IS DISTINCT FROM w.bid_volume_2 THEN 'bid_volume_2' END,
        CASE WHEN d.bid_volume_3 IS DISTINCT FROM w.bid_volume_3 THEN 'bid_volume_3' END,
        CASE WHEN d.bid_volume_4 IS DISTINCT FROM w.bid_volume_4 THEN 'bid_volume_4' END,
        CASE WHEN d.bid_volume_5 IS DISTINCT FROM w.bid_volume_5 THEN 'bid_volume_5' END,
        CASE WHEN d.ask_volume_1 IS DISTINCT FROM w.ask_volume_1 THEN 'ask_volume_1' END,
        CASE WHEN d.ask_volume_2 IS DISTINCT FROM w.ask_volume_2 THEN 'ask_volume_2' END,
        CASE WHEN d.ask_volume_3 IS DISTINCT FROM w.ask_volume_3 THEN 'ask_volume_3' END,
        CASE WHEN d.ask_volume_4 IS DISTINCT FROM w.ask_volume_4 THEN 'ask_volume_4' END,
        CASE WHEN d.ask_volume_5 IS DISTINCT FROM w.ask_volume_5 THEN 'ask_volume_5' END,
        CASE WHEN d.localtime IS DISTINCT FROM w.localtime THEN 'localtime' END
    ], lambda x: x IS NOT NULL) AS changed
  FROM tick_data d JOIN w USING (symbol, exchange, datetime))
WHERE len(changed) > 0
