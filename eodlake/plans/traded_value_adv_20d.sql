-- uses: normalized_price_feed, normalized_index_feed, classified_events, feature_panel
-- traded_value_adv_20d over every instrument and date.
SELECT instrument_id, trade_date, adv_20d FROM panel
