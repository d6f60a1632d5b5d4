-- uses: disclosure_records
-- The streamed events equal the stored events after upserting the last mapped record of each six-column key (NULL matching NULL).
incoming AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY instrument_id, event_type, source, announce_date, ex_date,
                                              effective_date
                                 ORDER BY requested_date DESC, response_id DESC, position DESC) AS rn
    FROM action_mapped WHERE instrument_id IS NOT NULL) WHERE rn = 1
),
matched AS (
  SELECT s.instrument_id, s.event_type, s.announce_date, s.ex_date, s.effective_date,
         CASE WHEN i.rn IS NOT NULL THEN i.ratio_value ELSE s.ratio_value END AS ratio_value,
         CASE WHEN i.rn IS NOT NULL THEN i.cash_value ELSE s.cash_value END AS cash_value, s.source,
         CASE WHEN i.rn IS NOT NULL THEN i.raw_payload ELSE s.raw_payload END AS raw_payload,
         CASE WHEN i.rn IS NOT NULL THEN 'updated' ELSE 'untouched' END AS change
  FROM action_events s LEFT JOIN incoming i
    ON i.instrument_id = s.instrument_id AND i.event_type = s.event_type AND i.source = s.source
   AND i.announce_date IS NOT DISTINCT FROM s.announce_date AND i.ex_date IS NOT DISTINCT FROM s.ex_date
   AND i.effective_date IS NOT DISTINCT FROM s.effective_date
)
SELECT * FROM matched
UNION ALL
SELECT i.instrument_id, i.event_type, i.announce_date, i.ex_date, i.effective_date, i.ratio_value, i.cash_value,
       i.source, i.raw_payload, 'inserted'
FROM incoming i WHERE NOT EXISTS (
  SELECT 1 FROM action_events s
  WHERE i.instrument_id = s.instrument_id AND i.event_type = s.event_type AND i.source = s.source
    AND i.announce_date IS NOT DISTINCT FROM s.announce_date AND i.ex_date IS NOT DISTINCT FROM s.ex_date
    AND i.effective_date IS NOT DISTINCT FROM s.effective_date)
