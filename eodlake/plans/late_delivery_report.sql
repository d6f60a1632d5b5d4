-- uses: normalized_price_feed
-- Per requested date: late bars, their keys, changed closes and the largest lag.
arrivals AS (
  SELECT trade_date, symbol, market_code, response_id, seq, requested_date, close, count(*) AS copies
  FROM normalized_price_feed WHERE error_count = 0 GROUP BY ALL
),
ordered AS (
  SELECT *, lag(close) OVER w AS prev_close, lag(1) OVER w AS has_prev
  FROM arrivals
  WINDOW w AS (PARTITION BY trade_date, symbol, market_code ORDER BY response_id, seq)
)
SELECT requested_date, CAST(sum(copies) AS BIGINT) AS late_rows,
       count(DISTINCT (trade_date, symbol, market_code)) AS late_keys,
       CAST(coalesce(sum(copies) FILTER (WHERE has_prev IS NOT NULL AND close IS DISTINCT FROM prev_close), 0) AS BIGINT)
         AS changed_close,
       CAST(max(requested_date - trade_date) AS INTEGER) AS max_lag_days
FROM ordered WHERE trade_date < requested_date
GROUP BY requested_date
