-- uses: normalized_price_feed, ingested_price_bars, classified_events, universe_rows
-- The screened universe of every weekday with one exclusion reason per row.
SELECT snapshot_date, universe_name, instrument_id, symbol, name_kr, market_code, asset_type,
       exclusion_reason IS NULL AS included_flag, exclusion_reason
FROM universe_rows
