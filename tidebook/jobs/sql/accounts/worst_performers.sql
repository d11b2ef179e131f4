-- The twenty lowest results, each with the first wallet that signed for the account.
SELECT (row_number() OVER (ORDER BY pnl NULLS LAST, account))::INT AS place, account, pnl, wallet
FROM period_pnl
LEFT JOIN (
    SELECT account, first(owner ORDER BY ts, owner) AS wallet
    FROM transfers
    WHERE group_id = 'main.1' AND owner IS NOT NULL
    GROUP BY account
) USING (account)
QUALIFY place <= 20
