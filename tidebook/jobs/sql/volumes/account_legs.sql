-- Both legs of every trade, with the account's relations and the exact volume.
SELECT market AS instrument, id, ts, liquidity_type, account, owner, nullif(delegate, repeat('1', 32)) AS delegate,
    referrer, notional AS volume
FROM (
    SELECT *, 'maker' AS liquidity_type, maker AS account FROM market_fills
    UNION ALL
    SELECT *, 'taker', taker FROM market_fills
)
LEFT JOIN margin_accounts USING (account)
