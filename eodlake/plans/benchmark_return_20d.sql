-- uses: normalized_index_feed
-- KOSPI benchmark: lowest code per date, last delivered close, and its 20-row return.
per_code AS (
  SELECT trade_date, index_code, arg_max(close, response_id) AS close
  FROM normalized_index_feed WHERE batch_ok AND index_family = 'KOSPI' GROUP BY ALL
), series AS (
  SELECT trade_date, arg_min(index_code, index_code) AS index_code, arg_min(close, index_code) AS close
  FROM per_code GROUP BY trade_date
)
SELECT trade_date, index_code, close,
       CASE WHEN lag(close, 20) OVER (ORDER BY trade_date) <> 0
            THEN close / lag(close, 20) OVER (ORDER BY trade_date) - 1 END AS bench_ret_20d
FROM series
