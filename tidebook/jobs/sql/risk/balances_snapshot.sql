-- The token balances with their accounts' risk.
SELECT asset, account, deposits, borrows, unsettled, net, (net * price)::DOUBLE AS value,
    r.* EXCLUDE (account, health), TIMESTAMPTZ '2022-09-08 12:00:00Z' AS ts
FROM account_assets
JOIN account_risk r USING (account)
WHERE deposits <> 0 OR borrows <> 0
