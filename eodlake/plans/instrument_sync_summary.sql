-- uses: instrument_records
-- Per requested date of the feed: snapshot size, incoming keys, ETFs and outcomes against the given master.
dates AS (SELECT DISTINCT requested_date AS target_date FROM instrument_feed),
bad AS (
  SELECT requested_date FROM instrument_failed_responses
  UNION SELECT requested_date FROM instrument_typed WHERE error_count > 0
),
last_rec AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY requested_date, symbol, market_code, asset_type
                                 ORDER BY response_id DESC, position DESC) AS rn
    FROM instrument_typed) WHERE rn = 1
),
stored AS (SELECT DISTINCT symbol, market_code, asset_type FROM instrument_master),
per_date AS (
  SELECT l.requested_date, count(*) AS instruments, count(*) FILTER (WHERE l.is_etf) AS etfs,
         count(*) FILTER (WHERE s.symbol IS NULL) AS inserted, count(*) FILTER (WHERE s.symbol IS NOT NULL) AS updated
  FROM last_rec l LEFT JOIN stored s
    ON s.symbol = l.symbol AND s.market_code = l.market_code AND s.asset_type = l.asset_type
  GROUP BY l.requested_date
),
recs AS (SELECT requested_date, count(*) AS records FROM instrument_typed GROUP BY requested_date)
SELECT d.target_date, b.requested_date IS NOT NULL AS failed,
       CAST(CASE WHEN b.requested_date IS NOT NULL THEN 0 ELSE coalesce(r.records, 0) END AS BIGINT) AS records,
       CAST(CASE WHEN b.requested_date IS NOT NULL THEN 0 ELSE coalesce(p.instruments, 0) END AS BIGINT) AS instruments,
       CAST(CASE WHEN b.requested_date IS NOT NULL THEN 0 ELSE coalesce(p.etfs, 0) END AS BIGINT) AS etfs,
       CAST(CASE WHEN b.requested_date IS NOT NULL THEN 0 ELSE coalesce(p.inserted, 0) END AS BIGINT) AS inserted,
       CAST(CASE WHEN b.requested_date IS NOT NULL THEN 0 ELSE coalesce(p.updated, 0) END AS BIGINT) AS updated,
       CAST(CASE WHEN b.requested_date IS NOT NULL THEN 0
                 ELSE (SELECT count(*) FROM stored) - coalesce(p.updated, 0) END AS BIGINT) AS untouched
FROM dates d
LEFT JOIN bad b ON b.requested_date = d.target_date
LEFT JOIN recs r ON r.requested_date = d.target_date
LEFT JOIN per_date p ON p.requested_date = d.target_date
