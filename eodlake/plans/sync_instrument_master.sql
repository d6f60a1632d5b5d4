-- uses: instrument_records
-- The master after upserting the latest snapshot on or before 2026-12-31, new keys numbered in key order.
snapshot AS (SELECT max(requested_date) AS d FROM instrument_feed WHERE requested_date <= DATE '2026-12-31'),
failed AS (
  SELECT count(*) > 0 AS f FROM (
    SELECT requested_date FROM instrument_failed_responses
    UNION ALL SELECT requested_date FROM instrument_typed WHERE error_count > 0) x, snapshot
  WHERE x.requested_date = snapshot.d
),
incoming AS (
  SELECT * FROM (
    SELECT t.*, row_number() OVER (PARTITION BY symbol, market_code, asset_type
                                   ORDER BY response_id DESC, position DESC) AS rn
    FROM instrument_typed t, snapshot, failed WHERE t.requested_date = snapshot.d AND NOT failed.f) WHERE rn = 1
),
new_keys AS (
  SELECT i.symbol, i.market_code, i.asset_type,
         (SELECT max(instrument_id) FROM instrument_master)
           + row_number() OVER (ORDER BY i.symbol, i.market_code, i.asset_type) AS instrument_id
  FROM incoming i LEFT JOIN instrument_master m
    ON m.symbol = i.symbol AND m.market_code = i.market_code AND m.asset_type = i.asset_type
  WHERE m.instrument_id IS NULL
)
SELECT m.instrument_id, m.symbol,
       CASE WHEN i.symbol IS NOT NULL THEN i.name_kr ELSE m.name_kr END AS name_kr, m.market_code, m.asset_type,
       CASE WHEN i.symbol IS NOT NULL THEN i.listing_status ELSE m.listing_status END AS listing_status,
       CASE WHEN i.symbol IS NOT NULL THEN i.is_tradable ELSE m.is_tradable END AS is_tradable, m.base_currency,
       CASE WHEN i.symbol IS NOT NULL THEN i.listing_date ELSE m.listing_date END AS listing_date,
       CASE WHEN i.symbol IS NOT NULL THEN i.delisting_date ELSE m.delisting_date END AS delisting_date,
       CASE WHEN i.symbol IS NOT NULL THEN 'updated' ELSE 'untouched' END AS change
FROM instrument_master m LEFT JOIN incoming i
  ON i.symbol = m.symbol AND i.market_code = m.market_code AND i.asset_type = m.asset_type
UNION ALL
SELECT n.instrument_id, i.symbol, i.name_kr, i.market_code, i.asset_type, i.listing_status, i.is_tradable, 'KRW',
       i.listing_date, i.delisting_date, 'inserted'
FROM new_keys n JOIN incoming i USING (symbol, market_code, asset_type)
