-- The readings of each day's busiest account.
WITH busiest AS (
    SELECT symbol, day, account
    FROM (SELECT symbol, ts::DATE AS day, account, count(*) AS sent FROM order_deltas GROUP BY ALL)
    WHERE account IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, day ORDER BY sent DESC, account) = 1
)
SELECT symbol, ts, account, bids, asks, slot FROM maker_readings JOIN busiest USING (symbol, day, account)
