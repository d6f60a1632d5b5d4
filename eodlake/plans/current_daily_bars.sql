-- uses: normalized_price_feed, ingested_price_bars
-- The last delivered bar of every trade date and instrument, with the deliveries behind it.
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY trade_date, instrument_id ORDER BY response_id DESC, seq DESC) AS rn
  FROM ingested_price_bars
),
counted AS (
  SELECT trade_date, instrument_id, count(DISTINCT (response_id, seq)) AS deliveries,
         min(requested_date) AS first_requested, max(requested_date) AS last_requested
  FROM ingested_price_bars GROUP BY ALL
)
SELECT trade_date, instrument_id, market_code, open, high, low, close, volume, turnover, market_cap,
       shares_outstanding, response_id, seq, deliveries, counted.first_requested, counted.last_requested
FROM ranked JOIN counted USING (trade_date, instrument_id) WHERE rn = 1
