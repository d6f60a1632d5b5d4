-- uses: normalized_price_feed, normalized_index_feed, classified_events, feature_panel
-- price_volatility_20d over every instrument and date.
SELECT instrument_id, trade_date, vol_20d FROM panel
