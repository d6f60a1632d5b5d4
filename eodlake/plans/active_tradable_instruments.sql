-- Instruments that are tradable and exactly ACTIVE in the stored master.
SELECT instrument_id, symbol, market_code, asset_type, name_kr
FROM instrument_master WHERE is_tradable AND listing_status = 'ACTIVE'
