-- uses: disclosure_records
-- Mapped records per requested day and canonical type, with the type's price effect.
SELECT requested_date, event_type, count(*) AS records,
       event_type IN ('SPLIT', 'STOCK_SPLIT', '액면분할', 'REVERSE_SPLIT', 'STOCK_CONSOLIDATION', '액면병합',
                      'BONUS_ISSUE', '무상증자', 'RIGHTS_ISSUE', '유상증자') AS price_affecting
FROM action_mapped WHERE instrument_id IS NOT NULL GROUP BY ALL
