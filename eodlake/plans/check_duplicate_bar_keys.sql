-- uses: normalized_price_feed, ingested_price_bars
-- Surplus bars per check date with bars.
SELECT d.trade_date, 'no_duplicate_keys' AS check_name, CAST(count(*) - count(DISTINCT b.instrument_id) AS BIGINT) AS observed,
       CASE WHEN count(*) - count(DISTINCT b.instrument_id) > 0 THEN 'FAIL' ELSE 'PASS' END AS result
FROM check_dates d JOIN ingested_price_bars b USING (trade_date) GROUP BY d.trade_date
