-- Sync preflight per calendar day of the span, from the latest sync run of that day.
WITH days AS (
  SELECT CAST(d AS DATE) AS trade_date FROM range(DATE '2025-01-02', DATE '2027-01-01', INTERVAL 1 DAY) t(d)
), latest AS (
  SELECT target_date, status FROM (
    SELECT *, row_number() OVER (PARTITION BY target_date ORDER BY ingest_run_id DESC) AS rn
    FROM run_ledger WHERE job_name = 'sync_corporate_action_events' AND target_date IS NOT NULL
  ) WHERE rn = 1
)
SELECT d.trade_date, 'corporate_action_sync' AS check_name, l.status AS raw_status,
       coalesce(l.status IN ('SUCCESS', 'WARNING'), false) AS synced,
       coalesce(nullif(upper(trim(l.status)), ''), 'MISSING') AS preflight_status
FROM days d LEFT JOIN latest l ON l.target_date = d.trade_date
