-- Preflight status counts of the latest factor builds, per date and in total.
WITH latest AS (
  SELECT job_name, target_date, status FROM (
    SELECT *, row_number() OVER (PARTITION BY job_name, target_date ORDER BY ingest_run_id DESC) AS rn
    FROM run_ledger WHERE target_date IS NOT NULL
  ) WHERE rn = 1
), outcomes AS (
  SELECT b.target_date,
         coalesce(nullif(upper(trim(s.status)), ''), 'MISSING') AS st
  FROM latest b LEFT JOIN latest s
    ON s.target_date = b.target_date AND s.job_name = 'sync_corporate_action_events'
  WHERE b.job_name = 'build_price_adjustment_factor'
), per_date AS (
  SELECT target_date, false AS is_total, count(*) AS checks,
         count(*) FILTER (WHERE st = 'SUCCESS') AS success, count(*) FILTER (WHERE st = 'WARNING') AS warning,
         count(*) FILTER (WHERE st = 'MISSING') AS missing, count(*) FILTER (WHERE st = 'NOT_REQUIRED') AS not_required
  FROM outcomes GROUP BY target_date
)
SELECT * FROM per_date
UNION ALL
SELECT NULL, true, sum(checks), sum(success), sum(warning), sum(missing), sum(not_required)
FROM per_date HAVING count(*) > 0
