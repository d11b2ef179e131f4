-- Each asset's balances by value.
SELECT asset, row_number() OVER (PARTITION BY asset ORDER BY value DESC, account) AS place, * EXCLUDE (asset)
FROM export_balances_csv
