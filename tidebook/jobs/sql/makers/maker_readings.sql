-- Every account's depth after every message of its symbol and day.
WITH resting AS (
    SELECT m.symbol, m.ts, account,
        sum(price::DECIMAL(20, 8) * amount) FILTER (side = 'bids') AS bids,
        sum(price::DECIMAL(20, 8) * amount) FILTER (side = 'asks') AS asks
    FROM delta_messages m
    JOIN order_lifetimes o
        ON o.symbol = m.symbol AND o.day = m.day AND set_at <= ts AND ts < coalesce(gone_at, 'infinity')
    GROUP BY ALL
)
SELECT symbol, day, ts, slot, account, coalesce(bids, 0)::DOUBLE AS bids, coalesce(asks, 0)::DOUBLE AS asks
FROM delta_messages
JOIN (SELECT DISTINCT symbol, ts::DATE AS day, account FROM order_deltas WHERE account IS NOT NULL) USING (symbol, day)
LEFT JOIN resting USING (symbol, ts, account)
