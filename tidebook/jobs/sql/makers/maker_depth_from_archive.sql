-- The mean of each account's resting value over the steps of each minute, per book.
WITH steps AS (
    SELECT venue, symbol, ts::DATE AS day, ts, bool_or(is_snapshot) AS clears
    FROM order_deltas_from_archive
    GROUP BY ALL
), writes AS (
    SELECT *, ts::DATE AS day,
        lead(ts) OVER (PARTITION BY venue, symbol, ts::DATE, account, side, order_id ORDER BY ts, seq, pos)
            AS next_write
    FROM order_deltas_from_archive
    WHERE account IS NOT NULL
), lives AS (
    SELECT w.*, coalesce(least(next_write, s.ts), 'infinity') AS gone_at
    FROM writes w
    ASOF LEFT JOIN (SELECT * FROM steps WHERE clears) s
        ON s.venue = w.venue AND s.symbol = w.symbol AND s.day = w.day AND w.ts < s.ts
), resting AS (
    SELECT s.venue, s.symbol, s.ts, account,
        sum(price::DECIMAL(20, 8) * amount) FILTER (side = 'bids') AS bids,
        sum(price::DECIMAL(20, 8) * amount) FILTER (side = 'asks') AS asks
    FROM steps s
    JOIN lives l ON l.venue = s.venue AND l.symbol = s.symbol AND l.day = s.day AND l.ts <= s.ts AND s.ts < gone_at
    GROUP BY ALL
)
SELECT venue, symbol, account, date_trunc('minute', ts) AS minute,
    avg(coalesce(bids, 0)::DOUBLE) AS bids, avg(coalesce(asks, 0)::DOUBLE) AS asks
FROM steps
JOIN (SELECT DISTINCT venue, symbol, day, account FROM writes) USING (venue, symbol, day)
LEFT JOIN resting USING (venue, symbol, ts, account)
GROUP BY ALL
