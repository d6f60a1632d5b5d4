-- uses: instrument_records
-- ETF attribute rows of the records flagged as ETFs in the 2026-12-31 master sync.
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
),
ids AS (
  SELECT i.*, coalesce(m.instrument_id, n.instrument_id) AS instrument_id_of_key
  FROM incoming i
  LEFT JOIN instrument_master m ON m.symbol = i.symbol AND m.market_code = i.market_code AND m.asset_type = i.asset_type
  LEFT JOIN new_keys n ON n.symbol = i.symbol AND n.market_code = i.market_code AND n.asset_type = i.asset_type
)
SELECT instrument_id_of_key AS instrument_id, underlying_index, etf_category AS category,
       coalesce(leverage_type, 'NORMAL') AS leverage_type, management_company,
       CAST(expense_ratio AS DECIMAL(10, 4)) AS expense_ratio
FROM ids WHERE is_etf
