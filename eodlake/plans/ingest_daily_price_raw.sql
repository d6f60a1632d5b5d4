-- uses: normalized_price_feed, ingested_price_bars
-- Every mapped bar of the accepted batches, repeats and late rows included.
SELECT * FROM ingested_price_bars
