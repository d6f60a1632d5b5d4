-- Generated weekday sessions over the calendar feed's requested days, with previous and next session links.
WITH bounds AS (SELECT min(requested_date) AS a, max(requested_date) AS b FROM calendar_feed),
days AS (
  SELECT CAST(d AS DATE) AS trade_date, dayofweek(d) BETWEEN 1 AND 5 AS is_open
  FROM bounds, range(bounds.a, bounds.b + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
)
SELECT trade_date, is_open, 'KRX' AS market_scope,
       CASE WHEN is_open THEN '09:00:00' END AS open_time, CASE WHEN is_open THEN '15:30:00' END AS close_time,
       false AS is_half_day,
       (SELECT max(p.trade_date) FROM days p WHERE p.is_open AND p.trade_date < d.trade_date) AS prev_trade_date,
       CASE WHEN is_open THEN (SELECT min(n.trade_date) FROM days n WHERE n.is_open AND n.trade_date > d.trade_date)
       END AS next_trade_date
FROM days d
