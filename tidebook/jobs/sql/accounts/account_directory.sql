-- The directory, in which empty text is null.
SELECT nullif(COLUMNS(*), '')
FROM (
    SELECT account, owner AS signer, nullif(delegate, repeat('1', 32)) AS delegate, advanced_orders, account_name
    FROM margin_accounts
)
