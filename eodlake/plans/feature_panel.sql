-- uses: normalized_price_feed, normalized_index_feed, classified_events, feature_panel
-- feature_panel over every instrument and date.
SELECT instrument_id, trade_date, adj_close, ret_5d, ret_20d, ret_60d, vol_20d, adv_20d, breakout_20d, relative_strength FROM panel
