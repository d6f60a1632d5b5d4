-- uses: normalized_price_feed, ingested_price_bars
-- Distinct stored bars of the three daily markets from 2025-12-01 through 2026-06-30 (seven months).
SELECT DISTINCT trade_date, instrument_id, market_code, open, high, low, close, volume, turnover, market_cap,
       shares_outstanding, data_source
FROM ingested_price_bars
WHERE trade_date BETWEEN DATE '2025-12-01' AND DATE '2026-06-30' AND market_code IN ('KOSPI', 'KOSDAQ', 'ETF')
