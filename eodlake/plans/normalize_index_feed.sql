-- uses: normalized_index_feed
-- Every delivered index row typed, with its error count and batch flag.
SELECT * FROM normalized_index_feed
