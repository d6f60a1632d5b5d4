-- uses: normalized_price_feed, normalized_index_feed, classified_events, feature_panel
-- Forward-adjusted close and raw turnover per instrument and date.
SELECT instrument_id, trade_date, adj_close, turnover, factor, row_no FROM adjusted_series
