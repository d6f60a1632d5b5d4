-- uses: normalized_price_feed, ingested_price_bars, normalized_index_feed, daily_checks
-- The daily checks of every weekday (six, or three without bars) and the date's status.
SELECT * FROM daily_checks
