-- uses: normalized_price_feed, normalized_index_feed, ingested_price_bars, classified_events, universe_rows, feature_panel, feature_snapshot_rows
-- Features of each weekday's included instruments as seen from seven calendar months of history.
SELECT * FROM feature_rows
