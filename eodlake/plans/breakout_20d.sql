-- uses: normalized_price_feed, normalized_index_feed, classified_events, feature_panel
-- breakout_20d over every instrument and date.
SELECT instrument_id, trade_date, breakout_20d FROM panel
