-- uses: calendar_records
-- Typed calendar records of the usable responses.
SELECT response_id, position, trade_date, is_open, market_scope, open_time, close_time, is_half_day,
       prev_trade_date, next_trade_date, error_count
FROM calendar_typed
