WITH pairs AS (
    SELECT f.fast::INTEGER AS fast, s.slow::INTEGER AS slow
    FROM (VALUES (5), (10), (20)) AS f(fast), (VALUES (30), (60), (120)) AS s(slow)
), numbered AS (
    SELECT symbol, exchange, interval, close_price AS close,
           row_number() OVER series AS place, lead(close_price) OVER series - close_price AS move,
           avg(close_price) OVER (series ROWS 4 PRECEDING) AS mean_5, avg(close_price) OVER (series ROWS 9 PRECEDING) AS mean_10,
           avg(close_price) OVER (series ROWS 19 PRECEDING) AS mean_20, avg(close_price) OVER (series ROWS 29 PRECEDING) AS mean_30,
           avg(close_price) OVER (series ROWS 59 PRECEDING) AS mean_60, avg(close_price) OVER (series ROWS 119 PRECEDING) AS mean_120
    FROM bar_data
    WINDOW series AS (PARTITION BY symbol, exchange, interval ORDER BY datetime)
), apart AS (
    SELECT *, CASE fast WHEN 5 THEN mean_5 WHEN 10 THEN mean_10 ELSE mean_20 END
              - CASE slow WHEN 30 THEN mean_30 WHEN 60 THEN mean_60 ELSE mean_120 END AS difference
    FROM numbered, pairs
), held AS (
    SELECT *, coalesce(last_value(CASE WHEN place >= slow AND abs(difference) > 1e-9 * abs(close) THEN sign(difference) END IGNORE NULLS) OVER (
               PARTITION BY symbol, exchange, interval, fast, slow ORDER BY place ROWS UNBOUNDED PRECEDING), 0) AS position
    FROM apart
), changed AS (
    SELECT *, position <> lag(position, 1, 0) OVER (PARTITION BY symbol, exchange, interval, fast, slow ORDER BY place) AS traded
    FROM held
)
SELECT symbol, exchange, interval, fast, slow, count(*) AS bars, count(*) FILTER (traded) AS trades,
       round(sum(position * coalesce(move, 0)), 4) AS profit
FROM changed
GROUP BY ALL
