-- uses: normalized_index_feed
-- Accepted, rejected and late index rows per requested date and delivered family.
SELECT requested_date, index_family,
       count(*) FILTER (WHERE batch_ok) AS rows,
       count(DISTINCT index_code) FILTER (WHERE batch_ok) AS codes,
       count(*) FILTER (WHERE NOT batch_ok) AS rejected,
       count(*) FILTER (WHERE batch_ok AND trade_date < requested_date) AS late
FROM normalized_index_feed GROUP BY ALL
