-- Each asset's deposits and borrows.
SELECT asset, sum(abs(deposits)) AS total_deposits, sum(abs(borrows)) AS total_borrows, max(ts) AS last_updated
FROM balances_snapshot
GROUP BY asset
