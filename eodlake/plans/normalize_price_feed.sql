-- uses: normalized_price_feed
-- Every delivered price row typed, with its error count and batch flag.
SELECT response_id, seq, requested_date, trade_date, symbol, market_code, asset_type, open, high, low, close,
       volume, turnover, market_cap, shares_outstanding, error_count, batch_ok
FROM normalized_price_feed
