-- uses: disclosure_records
-- Every distinct stored or delivered raw event type with its canonical type, factor type and price effect.
raw_types AS (
  SELECT event_type AS raw_type FROM action_events WHERE event_type IS NOT NULL
  UNION SELECT event_type FROM action_typed WHERE event_type IS NOT NULL
),
once AS (SELECT raw_type, CASE WHEN raw_type IS NULL THEN NULL WHEN upper(regexp_replace(raw_type, '^\s+|\s+$', '', 'g')) = '' THEN 'UNKNOWN' WHEN upper(regexp_replace(raw_type, '^\s+|\s+$', '', 'g')) IN ('SPLIT', 'STOCK_SPLIT', '액면분할') THEN 'SPLIT' WHEN upper(regexp_replace(raw_type, '^\s+|\s+$', '', 'g')) IN ('REVERSE_SPLIT', 'STOCK_CONSOLIDATION', '액면병합') THEN 'REVERSE_SPLIT' WHEN upper(regexp_replace(raw_type, '^\s+|\s+$', '', 'g')) IN ('BONUS_ISSUE', '무상증자') THEN 'BONUS_ISSUE' WHEN upper(regexp_replace(raw_type, '^\s+|\s+$', '', 'g')) IN ('RIGHTS_ISSUE', '유상증자') THEN 'RIGHTS_ISSUE' WHEN upper(regexp_replace(raw_type, '^\s+|\s+$', '', 'g')) IN ('CASH_DIVIDEND', 'DIVIDEND', '현금배당') THEN 'DIVIDEND_CASH' WHEN upper(regexp_replace(raw_type, '^\s+|\s+$', '', 'g')) IN ('STOCK_DIVIDEND', '주식배당') THEN 'DIVIDEND_STOCK' ELSE coalesce(nullif(regexp_replace(regexp_replace(upper(regexp_replace(raw_type, '^\s+|\s+$', '', 'g')), '[^A-Za-z0-9_]+', '_', 'g'), '^_+|_+$', '', 'g'), ''), 'UNKNOWN') END AS canonical FROM raw_types)
SELECT raw_type, canonical, CASE WHEN canonical IS NULL THEN NULL WHEN upper(regexp_replace(canonical, '^\s+|\s+$', '', 'g')) = '' THEN 'UNKNOWN' WHEN upper(regexp_replace(canonical, '^\s+|\s+$', '', 'g')) IN ('SPLIT', 'STOCK_SPLIT', '액면분할') THEN 'SPLIT' WHEN upper(regexp_replace(canonical, '^\s+|\s+$', '', 'g')) IN ('REVERSE_SPLIT', 'STOCK_CONSOLIDATION', '액면병합') THEN 'REVERSE_SPLIT' WHEN upper(regexp_replace(canonical, '^\s+|\s+$', '', 'g')) IN ('BONUS_ISSUE', '무상증자') THEN 'BONUS_ISSUE' WHEN upper(regexp_replace(canonical, '^\s+|\s+$', '', 'g')) IN ('RIGHTS_ISSUE', '유상증자') THEN 'RIGHTS_ISSUE' WHEN upper(regexp_replace(canonical, '^\s+|\s+$', '', 'g')) IN ('CASH_DIVIDEND', 'DIVIDEND', '현금배당') THEN 'DIVIDEND_CASH' WHEN upper(regexp_replace(canonical, '^\s+|\s+$', '', 'g')) IN ('STOCK_DIVIDEND', '주식배당') THEN 'DIVIDEND_STOCK' ELSE coalesce(nullif(regexp_replace(regexp_replace(upper(regexp_replace(canonical, '^\s+|\s+$', '', 'g')), '[^A-Za-z0-9_]+', '_', 'g'), '^_+|_+$', '', 'g'), ''), 'UNKNOWN') END AS factor_type,
       (CASE WHEN canonical IS NULL THEN NULL WHEN upper(regexp_replace(canonical, '^\s+|\s+$', '', 'g')) = '' THEN 'UNKNOWN' WHEN upper(regexp_replace(canonical, '^\s+|\s+$', '', 'g')) IN ('SPLIT', 'STOCK_SPLIT', '액면분할') THEN 'SPLIT' WHEN upper(regexp_replace(canonical, '^\s+|\s+$', '', 'g')) IN ('REVERSE_SPLIT', 'STOCK_CONSOLIDATION', '액면병합') THEN 'REVERSE_SPLIT' WHEN upper(regexp_replace(canonical, '^\s+|\s+$', '', 'g')) IN ('BONUS_ISSUE', '무상증자') THEN 'BONUS_ISSUE' WHEN upper(regexp_replace(canonical, '^\s+|\s+$', '', 'g')) IN ('RIGHTS_ISSUE', '유상증자') THEN 'RIGHTS_ISSUE' WHEN upper(regexp_replace(canonical, '^\s+|\s+$', '', 'g')) IN ('CASH_DIVIDEND', 'DIVIDEND', '현금배당') THEN 'DIVIDEND_CASH' WHEN upper(regexp_replace(canonical, '^\s+|\s+$', '', 'g')) IN ('STOCK_DIVIDEND', '주식배당') THEN 'DIVIDEND_STOCK' ELSE coalesce(nullif(regexp_replace(regexp_replace(upper(regexp_replace(canonical, '^\s+|\s+$', '', 'g')), '[^A-Za-z0-9_]+', '_', 'g'), '^_+|_+$', '', 'g'), ''), 'UNKNOWN') END) IN ('SPLIT', 'REVERSE_SPLIT', 'BONUS_ISSUE', 'RIGHTS_ISSUE') AS affects_price
FROM once
