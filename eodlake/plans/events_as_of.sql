-- Stored events effective (else ex-dated) on or before 2026-06-30.
SELECT instrument_id, event_type, announce_date, ex_date, effective_date,
       coalesce(effective_date, ex_date) AS event_date, ratio_value, cash_value
FROM action_events WHERE coalesce(effective_date, ex_date) <= DATE '2026-06-30'
