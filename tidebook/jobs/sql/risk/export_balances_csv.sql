-- The balances of accounts that are not dust.
SELECT asset, account, net, value, * EXCLUDE (asset, account, net, value, unsettled, ts)
FROM balances_snapshot
WHERE assets >= 50
