-- uses: normalized_price_feed, ingested_price_bars, classified_events
-- Stored bars of each weekday times that day's stored factor (rounded to 10 decimals).
qualifying AS (
  SELECT instrument_id, event_date, CAST(ratio_value AS DOUBLE) AS ratio FROM classified_events
  WHERE event_date IS NOT NULL AND ratio_value > 0
    AND factor_type IN ('SPLIT', 'REVERSE_SPLIT', 'BONUS_ISSUE', 'RIGHTS_ISSUE')
),
factors AS (
  SELECT k.trade_date, k.instrument_id,
         CAST(CAST(coalesce(product(q.ratio), 1.0) AS DECIMAL(20, 10)) AS DOUBLE) AS f
  FROM (SELECT DISTINCT b.trade_date, b.instrument_id FROM ingested_price_bars b JOIN check_dates USING (trade_date)) k
  LEFT JOIN qualifying q ON q.instrument_id = k.instrument_id AND q.event_date <= k.trade_date
  GROUP BY ALL
)
SELECT b.trade_date, b.instrument_id, CASE WHEN b.market_code = 'ETF' THEN 'ETF' ELSE 'COMMON' END AS asset_type,
       b.open * f.f AS adj_open, b.high * f.f AS adj_high, b.low * f.f AS adj_low, b.close * f.f AS adj_close,
       f.f AS adjustment_factor, 'v1_corporate_action' AS adjustment_version, 'RAW' AS source_price_type
FROM ingested_price_bars b JOIN factors f USING (trade_date, instrument_id)
