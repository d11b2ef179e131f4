-- The liquidations of known perpetual markets, with the market's name and the exact absolute notional.
SELECT m.perp_name AS market, e.* EXCLUDE (address), e.price::DECIMAL(20, 8) * abs(e.quantity) AS notional
FROM liquidation_events e
JOIN markets m ON m.address = e.address AND m.perp_name IS NOT NULL
