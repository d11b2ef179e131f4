-- Each row that sets an order, with the time that day, if any, at which it was replaced or cleared.
WITH writes AS (
    SELECT *, ts::DATE AS day,
        lead(ts) OVER (PARTITION BY symbol, ts::DATE, account, side, order_id ORDER BY ts, delta_id) AS next_write
    FROM order_deltas
)
SELECT w.symbol, w.day, account, side, order_id, price, amount, w.ts AS set_at, least(next_write, s.ts) AS gone_at
FROM writes w
ASOF LEFT JOIN (SELECT * FROM delta_messages WHERE clears) s ON s.symbol = w.symbol AND s.day = w.day AND w.ts < s.ts
WHERE price <> 0 AND account IS NOT NULL
