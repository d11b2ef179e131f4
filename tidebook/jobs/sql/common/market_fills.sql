-- The fills of known perpetual markets, with the market's name and the exact notional.
SELECT m.perp_name AS market, f.* EXCLUDE (address), f.price::DECIMAL(20, 8) * f.quantity AS notional
FROM perp_fills f
JOIN markets m ON m.address = f.address AND m.perp_name IS NOT NULL
