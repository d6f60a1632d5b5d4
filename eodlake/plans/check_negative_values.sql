-- uses: normalized_price_feed, ingested_price_bars
-- Negative open, high, low, close and volume cells per check date with bars.
SELECT trade_date, 'non_negative_columns' AS check_name, CAST(n AS BIGINT) AS observed,
       CASE WHEN n > 0 THEN 'FAIL' ELSE 'PASS' END AS result
FROM (SELECT d.trade_date, sum(CAST(b.open < 0 AS INT)) FILTER (WHERE b.open IS NOT NULL)
        + coalesce(sum(CAST(b.high < 0 AS INT)), 0) + coalesce(sum(CAST(b.low < 0 AS INT)), 0)
        + coalesce(sum(CAST(b.close < 0 AS INT)), 0) + coalesce(sum(CAST(b.volume < 0 AS INT)), 0) AS n
      FROM check_dates d JOIN ingested_price_bars b USING (trade_date) GROUP BY d.trade_date)
