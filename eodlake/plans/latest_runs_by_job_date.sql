-- Latest run per job and target date, with the number of runs of the pair.
SELECT job_name, target_date, ingest_run_id, status, attempt_no, row_count, runs
FROM (
  SELECT *, row_number() OVER (PARTITION BY job_name, target_date ORDER BY ingest_run_id DESC) AS rn,
         count(*) OVER (PARTITION BY job_name, target_date) AS runs
  FROM run_ledger WHERE target_date IS NOT NULL
) WHERE rn = 1
