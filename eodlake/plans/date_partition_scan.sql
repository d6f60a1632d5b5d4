-- uses: normalized_price_feed, ingested_price_bars
-- Stored bars of 2025-06-02 in the three daily markets.
SELECT trade_date, instrument_id, market_code, open, high, low, close, volume, turnover
FROM ingested_price_bars WHERE trade_date = DATE '2025-06-02' AND market_code IN ('KOSPI', 'KOSDAQ', 'ETF')
