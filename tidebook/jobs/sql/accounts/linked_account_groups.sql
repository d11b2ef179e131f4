-- Each wallet's smallest account, spread along delegations until nothing changes.
WITH RECURSIVE uses AS (
    SELECT * FROM (SELECT account, unnest([owner, delegate]) AS wallet FROM margin_accounts)
    WHERE wallet <> repeat('1', 32)
), links AS (
    SELECT DISTINCT a.wallet, b.wallet AS other FROM uses a JOIN uses b USING (account)
), reached (wallet, seed) AS (
    SELECT wallet, min(account) FROM uses GROUP BY wallet
    UNION
    SELECT other, seed FROM reached JOIN links USING (wallet)
)
SELECT *, count(*) OVER (PARTITION BY group_account) AS group_size
FROM (
    SELECT account, least(account, min(seed)) AS group_account
    FROM margin_accounts
    LEFT JOIN uses USING (account)
    LEFT JOIN reached USING (wallet)
    GROUP BY account
)
