-- uses: classified_events
-- Product and count of price-affecting positive ratios dated on or before 2026-12-31.
SELECT instrument_id,
       coalesce(product(CAST(ratio_value AS DOUBLE)) FILTER (WHERE q), 1.0) AS factor,
       CAST(count(*) FILTER (WHERE q) AS INTEGER) AS event_count
FROM (SELECT *, (event_date <= DATE '2026-12-31'
                 AND factor_type IN ('SPLIT', 'REVERSE_SPLIT', 'BONUS_ISSUE', 'RIGHTS_ISSUE')
                 AND ratio_value > 0) AS q
      FROM classified_events)
GROUP BY instrument_id
