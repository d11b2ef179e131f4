-- The open positions with their accounts' risk.
SELECT account, perp_name AS instrument, position_size, (position_size * price)::DOUBLE AS notional,
    r.* EXCLUDE (account, health), liquidation_price, TIMESTAMPTZ '2022-09-08 12:00:00Z' AS ts
FROM account_assets
JOIN account_risk r USING (account)
LEFT JOIN liquidation_distance USING (account, asset)
WHERE position_size <> 0
