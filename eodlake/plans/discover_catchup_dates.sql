-- Open dates of the last 31 days of the stored calendar that are not research-ready, with the reason.
WITH bounds AS (SELECT max(trade_date) AS b FROM market_days)
SELECT d.trade_date, CASE WHEN r.trade_date IS NULL THEN 'no_status' ELSE 'not_ready' END AS reason
FROM market_days d CROSS JOIN bounds
LEFT JOIN ready_status r ON r.trade_date = d.trade_date
WHERE d.is_open AND d.trade_date BETWEEN bounds.b - 30 AND bounds.b AND coalesce(r.research_ready, false) = false
