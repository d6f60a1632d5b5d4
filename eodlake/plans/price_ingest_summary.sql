-- uses: normalized_price_feed
-- Mapped, unmapped and rejected rows per requested date and delivered market text.
SELECT p.requested_date, p.market_code,
       count(*) FILTER (WHERE p.batch_ok AND i.instrument_id IS NOT NULL) AS mapped_rows,
       count(*) FILTER (WHERE p.batch_ok AND i.instrument_id IS NULL) AS unmapped_rows,
       count(DISTINCT i.instrument_id) FILTER (WHERE p.batch_ok) AS distinct_instruments,
       count(*) FILTER (WHERE NOT p.batch_ok) AS rejected_rows
FROM normalized_price_feed p
LEFT JOIN (SELECT * FROM instrument_master WHERE is_tradable AND listing_status = 'ACTIVE') i
  ON i.symbol = p.symbol AND i.market_code = p.market_code AND i.asset_type = p.asset_type
GROUP BY ALL
HAVING count(*) FILTER (WHERE p.batch_ok) > 0
