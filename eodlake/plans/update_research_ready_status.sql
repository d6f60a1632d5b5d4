-- uses: normalized_price_feed, normalized_index_feed, ingested_price_bars, classified_events, universe_rows, feature_panel, feature_snapshot_rows, daily_checks
-- The six readiness gates of every weekday, their conjunction and the notes of the failed gates.
latest_sync AS (
  SELECT target_date, status FROM (
    SELECT *, row_number() OVER (PARTITION BY target_date ORDER BY ingest_run_id DESC) AS rn
    FROM run_ledger WHERE job_name = 'sync_corporate_action_events' AND target_date IS NOT NULL) WHERE rn = 1
),
gates AS (
  SELECT d.trade_date,
         EXISTS (SELECT 1 FROM market_days m WHERE m.trade_date = d.trade_date)
           AND EXISTS (SELECT 1 FROM instrument_master WHERE is_tradable AND listing_status = 'ACTIVE')
           AS reference_ready,
         EXISTS (SELECT 1 FROM ingested_price_bars b WHERE b.trade_date = d.trade_date) AS raw_ready,
         EXISTS (SELECT 1 FROM daily_checks c WHERE c.trade_date = d.trade_date)
           AND NOT EXISTS (SELECT 1 FROM daily_checks c WHERE c.trade_date = d.trade_date AND c.result = 'FAIL')
           AS validated,
         EXISTS (SELECT 1 FROM ingested_price_bars b WHERE b.trade_date = d.trade_date) AS adjusted_ready,
         EXISTS (SELECT 1 FROM feature_rows f WHERE f.snapshot_date = d.trade_date) AS feature_ready,
         coalesce(s.status IN ('SUCCESS', 'WARNING'), false) AS synced, s.status AS raw_status
  FROM check_dates d LEFT JOIN latest_sync s ON s.target_date = d.trade_date
)
SELECT trade_date, reference_ready, raw_ready, validated, adjusted_ready, feature_ready,
       reference_ready AND raw_ready AND validated AND adjusted_ready AND feature_ready AND synced AS research_ready,
       CASE WHEN reference_ready AND raw_ready AND validated AND adjusted_ready AND feature_ready AND synced THEN 'ready'
            ELSE concat_ws(',',
              CASE WHEN NOT reference_ready THEN 'reference_not_ready' END,
              CASE WHEN NOT raw_ready THEN 'raw_not_ready' END,
              CASE WHEN NOT validated THEN 'validation_not_passed' END,
              CASE WHEN NOT adjusted_ready THEN 'adjusted_not_ready' END,
              CASE WHEN NOT feature_ready THEN 'feature_not_ready' END,
              CASE WHEN NOT synced THEN 'corporate_action_sync_not_ready(' || coalesce(raw_status, 'None') || ')' END)
       END AS status_note
FROM gates
