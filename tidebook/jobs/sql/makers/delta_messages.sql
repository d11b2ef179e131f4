-- The messages that the order deltas form.
SELECT symbol, ts::DATE AS day, ts, bool_or(is_snapshot) AS clears, max(slot) AS slot FROM order_deltas GROUP BY ALL
