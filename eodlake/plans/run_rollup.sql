-- Latest runs of the ten daily stages over the span, cut at the first failure.
WITH stages(job_name, stage_no) AS (VALUES
  ('sync_market_calendar', 1), ('sync_instrument_master', 2), ('ingest_daily_price_raw', 3),
  ('ingest_index_daily', 4), ('validate_daily_market_data', 5), ('build_price_adjustment_factor', 6),
  ('build_daily_price_adjusted', 7), ('build_universe_snapshot', 8), ('build_feature_snapshot', 9),
  ('update_research_ready_status', 10)
), latest AS (
  SELECT r.job_name, r.target_date, r.status, r.row_count, s.stage_no FROM (
    SELECT *, row_number() OVER (PARTITION BY job_name, target_date ORDER BY ingest_run_id DESC) AS rn
    FROM run_ledger WHERE target_date IS NOT NULL
  ) r JOIN stages s USING (job_name)
  WHERE rn = 1 AND r.target_date BETWEEN DATE '2025-01-02' AND DATE '2026-12-31'
), cut AS (
  SELECT target_date, stage_no, job_name FROM latest WHERE status = 'FAILED'
  ORDER BY target_date, stage_no LIMIT 1
), kept AS (
  SELECT l.* FROM latest l LEFT JOIN cut c ON true
  WHERE c.target_date IS NULL OR (l.target_date, l.stage_no) <= (c.target_date, c.stage_no)
)
SELECT count(*) AS outcomes, CAST(coalesce(sum(coalesce(row_count, 0)), 0) AS BIGINT) AS total_rows,
       CASE WHEN bool_or(status = 'FAILED') THEN 'FAILED' WHEN bool_or(status = 'WARNING') THEN 'WARNING'
            WHEN count(*) = 0 THEN 'WARNING' ELSE 'SUCCESS' END AS status,
       (SELECT target_date FROM cut) AS failed_date, (SELECT job_name FROM cut) AS failed_stage
FROM kept
