-- The orders of the order-level messages that are readable throughout. An empty snapshot keeps one row.
WITH messages AS (
    SELECT seq, venue, market, type, TRY_CAST(doc ->> 'timestamp' AS TIMESTAMPTZ) AS ts,
        seq > min(seq) OVER (PARTITION BY venue, payload) AS is_repeat,
        CASE
            WHEN type <> 'l3snapshot' THEN [doc]
            WHEN json_type(doc, '$.bids') = 'ARRAY' AND json_type(doc, '$.asks') = 'ARRAY'
                THEN json_extract(doc, '$.bids[*]') || json_extract(doc, '$.asks[*]')
        END AS entries
    FROM decoded_messages
    WHERE channel = 'level3' AND type IN ('l3snapshot', 'open', 'change', 'done', 'fill')
), listed AS (
    SELECT *, unnest(range(greatest(len(entries), 1))) AS pos, unnest(entries) AS entry
    FROM messages
    WHERE market IS NOT NULL AND ts IS NOT NULL AND entries IS NOT NULL
), typed AS (
    SELECT seq, pos::INT AS pos, venue, market AS symbol, type = 'l3snapshot' AS is_snapshot,
        CASE entry ->> 'side' WHEN 'buy' THEN 'bids' WHEN 'sell' THEN 'asks' END AS side,
        entry ->> 'orderId' AS order_id, entry ->> 'account' AS account,
        TRY_CAST(CASE type WHEN 'done' THEN '0' ELSE entry ->> 'price' END AS DECIMAL(18, 8)) AS price,
        TRY_CAST(CASE type WHEN 'done' THEN '0' ELSE entry ->> 'size' END AS DECIMAL(18, 6)) AS amount,
        ts, type, is_repeat, len(entries) = 0 AS is_empty
    FROM listed
)
SELECT * EXCLUDE (is_empty)
FROM typed
QUALIFY bool_and(
    is_empty OR coalesce(side || order_id IS NOT NULL AND (price > 0 OR type = 'done') AND amount >= 0, false)
) OVER (PARTITION BY seq)
