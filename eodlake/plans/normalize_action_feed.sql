-- uses: disclosure_records
-- Typed disclosure records of the successful responses, with the record as payload text.
SELECT response_id, position, requested_date, symbol, event_type, announce_date, ex_date, effective_date,
       ratio_value, cash_value, raw_payload, error_count
FROM action_typed
