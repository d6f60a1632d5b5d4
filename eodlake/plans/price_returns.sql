-- uses: normalized_price_feed, normalized_index_feed, classified_events, feature_panel
-- price_returns over every instrument and date.
SELECT instrument_id, trade_date, ret_5d, ret_20d, ret_60d FROM panel
