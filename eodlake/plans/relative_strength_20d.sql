-- uses: normalized_price_feed, normalized_index_feed, classified_events, feature_panel
-- relative_strength_20d over every instrument and date.
SELECT instrument_id, trade_date, relative_strength FROM panel
