-- Every account's value.
SELECT account, assets, liabilities, equity, leverage FROM account_risk
