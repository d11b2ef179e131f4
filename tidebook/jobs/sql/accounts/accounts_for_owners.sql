-- The accounts of wallets that have deposited.
SELECT owner, account
FROM margin_accounts
WHERE owner IN (SELECT owner FROM transfers WHERE side = 'Deposit' AND group_id = 'main.1')
