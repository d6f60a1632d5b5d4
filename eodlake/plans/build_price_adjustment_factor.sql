-- uses: normalized_price_feed, ingested_price_bars, classified_events
-- Factor and event count on each weekday for every instrument with a stored bar that day.
keys AS (SELECT DISTINCT b.trade_date, b.instrument_id FROM ingested_price_bars b JOIN check_dates USING (trade_date)),
qualifying AS (
  SELECT instrument_id, event_date, CAST(ratio_value AS DOUBLE) AS ratio FROM classified_events
  WHERE event_date IS NOT NULL AND ratio_value > 0
    AND factor_type IN ('SPLIT', 'REVERSE_SPLIT', 'BONUS_ISSUE', 'RIGHTS_ISSUE')
)
SELECT k.trade_date, k.instrument_id, 'v1_corporate_action' AS factor_version,
       CAST(coalesce(product(q.ratio), 1.0) AS DECIMAL(20, 10)) AS cumulative_factor,
       CAST(count(q.ratio) AS INTEGER) AS derived_from_event_count
FROM keys k LEFT JOIN qualifying q ON q.instrument_id = k.instrument_id AND q.event_date <= k.trade_date
GROUP BY ALL
