-- uses: normalized_price_feed
-- Last delivered valid bar per date, symbol and market, with delivery counts.
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY trade_date, symbol, market_code ORDER BY response_id DESC, seq DESC) AS rn,
         count(*) OVER (PARTITION BY trade_date, symbol, market_code) AS deliveries,
         min(requested_date) OVER (PARTITION BY trade_date, symbol, market_code) AS first_requested,
         max(requested_date) OVER (PARTITION BY trade_date, symbol, market_code) AS last_requested
  FROM normalized_price_feed WHERE error_count = 0
)
SELECT trade_date, symbol, market_code, asset_type, open, high, low, close, volume, turnover, market_cap,
       shares_outstanding, deliveries, first_requested, last_requested
FROM ranked WHERE rn = 1
