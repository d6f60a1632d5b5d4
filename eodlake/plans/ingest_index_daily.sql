-- uses: normalized_index_feed
-- Index rows of accepted batches of the span, stamped with their source.
SELECT response_id, requested_date, trade_date, index_code, index_name, index_family, open, high, low, close,
       volume, turnover, 'KRX' AS data_source
FROM normalized_index_feed WHERE batch_ok
