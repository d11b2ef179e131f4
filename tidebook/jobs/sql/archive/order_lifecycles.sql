-- Each order's first open, with its next done, the first later snapshot time that lacks it, and its fills.
WITH entries AS (
    SELECT * FROM order_entries WHERE NOT is_repeat
), opens AS (
    SELECT * FROM entries WHERE type = 'open'
    QUALIFY row_number() OVER (PARTITION BY venue, symbol, order_id ORDER BY ts, seq) = 1
), snapshots AS (
    SELECT venue, symbol, ts, list(order_id) AS ids FROM entries WHERE is_snapshot GROUP BY ALL
), ends AS (
    SELECT *,
        (SELECT min(e.ts) FROM entries e
         WHERE e.type = 'done' AND e.venue = o.venue AND e.symbol = o.symbol AND e.order_id = o.order_id
            AND (e.ts, e.seq) > (o.ts, o.seq)) AS done_at,
        (SELECT min(s.ts) FROM snapshots s
         WHERE s.venue = o.venue AND s.symbol = o.symbol AND s.ts > o.ts
            AND NOT list_contains(s.ids, o.order_id)) AS vanished_at,
        (SELECT sum(e.amount) FROM entries e
         WHERE e.type = 'fill' AND e.venue = o.venue AND e.symbol = o.symbol AND e.order_id = o.order_id) AS filled
    FROM opens o
)
SELECT venue, symbol, order_id, account, side, price, amount AS size, ts AS opened_at,
    least(done_at, vanished_at) AS closed_at,
    CASE WHEN closed_at IS NULL THEN 'resting' WHEN closed_at = done_at THEN 'done' ELSE 'vanished' END AS outcome,
    coalesce(filled, 0)::DECIMAL(28, 6) AS filled
FROM ends
