-- uses: normalized_price_feed
-- Valid delivered keys with no active tradable instrument, per requested date.
SELECT p.requested_date, p.symbol, p.market_code, p.asset_type, count(*) AS rows,
       min(p.trade_date) AS first_trade_date, max(p.trade_date) AS last_trade_date
FROM normalized_price_feed p
LEFT JOIN (SELECT * FROM instrument_master WHERE is_tradable AND listing_status = 'ACTIVE') i
  ON i.symbol = p.symbol AND i.market_code = p.market_code AND i.asset_type = p.asset_type
WHERE p.error_count = 0 AND i.instrument_id IS NULL
GROUP BY ALL
