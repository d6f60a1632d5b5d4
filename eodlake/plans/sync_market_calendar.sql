-- uses: calendar_records
-- The stored calendar after upserting the last valid record of each day from 2024-12-23 through 2026-12-31.
incoming AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY trade_date ORDER BY response_id DESC, position DESC) AS rn
    FROM calendar_typed
    WHERE error_count = 0 AND requested_date <= DATE '2026-12-31'
      AND trade_date BETWEEN DATE '2024-12-23' AND DATE '2026-12-31') WHERE rn = 1
)
SELECT coalesce(i.trade_date, m.trade_date) AS trade_date,
       CASE WHEN i.trade_date IS NOT NULL THEN i.is_open ELSE m.is_open END AS is_open,
       CASE WHEN i.trade_date IS NOT NULL THEN i.market_scope ELSE m.market_scope END AS market_scope,
       CASE WHEN i.trade_date IS NOT NULL THEN i.open_time ELSE m.open_time END AS open_time,
       CASE WHEN i.trade_date IS NOT NULL THEN i.close_time ELSE m.close_time END AS close_time,
       CASE WHEN i.trade_date IS NOT NULL THEN i.is_half_day ELSE m.is_half_day END AS is_half_day,
       CASE WHEN i.trade_date IS NOT NULL THEN i.prev_trade_date ELSE m.prev_trade_date END AS prev_trade_date,
       CASE WHEN i.trade_date IS NOT NULL THEN i.next_trade_date ELSE m.next_trade_date END AS next_trade_date,
       CASE WHEN m.trade_date IS NULL THEN 'inserted' WHEN i.trade_date IS NULL THEN 'untouched' ELSE 'updated' END
         AS change
FROM market_days m FULL OUTER JOIN incoming i ON i.trade_date = m.trade_date
