-- uses: disclosure_records
-- Per calendar day of the span: status and counts of records, mapped, inserted, updated and skipped.
days AS (
  SELECT CAST(unnest(generate_series(min(requested_date), max(requested_date), INTERVAL 1 DAY)) AS DATE) AS requested_date
  FROM (SELECT requested_date FROM action_feed UNION ALL SELECT requested_date FROM price_feed
        UNION ALL SELECT requested_date FROM index_feed)
),
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY instrument_id, event_type, source, announce_date, ex_date, effective_date
                                 ORDER BY requested_date, response_id, position) AS rn
    FROM action_mapped WHERE instrument_id IS NOT NULL) WHERE rn = 1
),
inserted AS (
  SELECT f.requested_date, count(*) AS n FROM firsts f
  WHERE NOT EXISTS (
    SELECT 1 FROM action_events s
    WHERE f.instrument_id = s.instrument_id AND f.event_type = s.event_type AND f.source = s.source
      AND f.announce_date IS NOT DISTINCT FROM s.announce_date AND f.ex_date IS NOT DISTINCT FROM s.ex_date
      AND f.effective_date IS NOT DISTINCT FROM s.effective_date)
  GROUP BY f.requested_date
),
per_day AS (
  SELECT requested_date, count(*) AS records, count(instrument_id) AS mapped,
         count(DISTINCT CASE WHEN instrument_id IS NULL THEN symbol END) AS distinct_unmapped
  FROM action_mapped GROUP BY requested_date
)
SELECT d.requested_date,
       CASE WHEN f.requested_date IS NOT NULL THEN 'FAILED' WHEN coalesce(p.records, 0) = 0 THEN 'WARNING'
            ELSE 'SUCCESS' END AS status,
       CAST(coalesce(p.records, 0) AS BIGINT) AS records, CAST(coalesce(p.mapped, 0) AS BIGINT) AS mapped,
       CAST(coalesce(i.n, 0) AS BIGINT) AS inserted, CAST(coalesce(p.mapped, 0) - coalesce(i.n, 0) AS BIGINT) AS updated,
       CAST(coalesce(p.records, 0) - coalesce(p.mapped, 0) AS BIGINT) AS skipped,
       CAST(coalesce(p.distinct_unmapped, 0) AS BIGINT) AS distinct_unmapped
FROM days d
LEFT JOIN (SELECT DISTINCT requested_date FROM action_failed_days) f ON f.requested_date = d.requested_date
LEFT JOIN per_day p ON p.requested_date = d.requested_date
LEFT JOIN inserted i ON i.requested_date = d.requested_date
