-- One instrument per symbol: ACTIVE, then tradable, then COMMON, then the lowest id.
SELECT symbol, instrument_id, market_code, asset_type, listing_status, candidates FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY (listing_status = 'ACTIVE') DESC,
                                 is_tradable DESC, (asset_type = 'COMMON') DESC, instrument_id) AS rn,
         count(*) OVER (PARTITION BY symbol) AS candidates
  FROM instrument_master
) WHERE rn = 1
