-- uses: normalized_price_feed, ingested_price_bars
-- Stored bar rows per check date against the number of active tradable instruments.
SELECT d.trade_date, 'expected_coverage' AS check_name, CAST(coalesce(c.n, 0) AS BIGINT) AS observed,
       CAST(e.expected AS BIGINT) AS expected,
       CASE WHEN e.expected > 0 THEN coalesce(c.n, 0) / e.expected END AS ratio,
       CASE WHEN e.expected <= 0 OR coalesce(c.n, 0) / e.expected < 0.90 THEN 'WARN' ELSE 'PASS' END AS result
FROM check_dates d
LEFT JOIN (SELECT trade_date, count(*) AS n FROM ingested_price_bars GROUP BY trade_date) c USING (trade_date)
CROSS JOIN (SELECT count(*) AS expected FROM instrument_master WHERE is_tradable AND listing_status = 'ACTIVE') e
