-- Open dates of the stored calendar, ascending.
SELECT trade_date FROM market_days WHERE is_open ORDER BY trade_date
