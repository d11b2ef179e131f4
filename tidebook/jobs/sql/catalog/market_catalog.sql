-- The perpetual markets.
SELECT perp_name AS market, address, asset AS base_symbol, decimals AS base_decimals,
    (SELECT decimals FROM markets WHERE is_quote) AS quote_decimals,
    market_index, bids_key, asks_key, events_key, base_lot_size, quote_lot_size
FROM markets
WHERE perp_name IS NOT NULL
