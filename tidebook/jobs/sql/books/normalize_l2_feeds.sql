-- The readable level-2 messages of both dialects.
WITH bodies AS (
    SELECT *, type IN ('partial', 'update') AS nested, CASE WHEN nested THEN doc -> '$.data' ELSE doc END AS body
    FROM decoded_messages
    WHERE type IN ('l2snapshot', 'l2update', 'partial', 'update') AND market IS NOT NULL
), typed AS (
    SELECT *,
        [
            [
                CASE WHEN json_array_length(e) = 2 THEN
                    {price: TRY_CAST(e ->> 0 AS DECIMAL(18, 8)), size: TRY_CAST(e ->> 1 AS DECIMAL(18, 6))}
                END FOR e IN entries
            ] FOR entries IN [json_extract(body, '$.bids[*]'), json_extract(body, '$.asks[*]')]
        ] AS sides,
        CASE
            WHEN nested THEN make_timestamptz((TRY_CAST(body ->> '$.time' AS DECIMAL(20, 6)) * 1000000)::BIGINT)
            ELSE TRY_CAST(body ->> '$.timestamp' AS TIMESTAMPTZ)
        END AS ts
    FROM bodies
    WHERE json_type(body, '$.bids') = 'ARRAY' AND json_type(body, '$.asks') = 'ARRAY'
)
SELECT seq, venue, market AS symbol, type IN ('l2snapshot', 'partial') AS is_snapshot,
    sides[1] AS bids, sides[2] AS asks, ts, received_at
FROM typed
WHERE ts IS NOT NULL AND len([e FOR e IN flatten(sides) IF e.price IS NULL OR e.size IS NULL]) = 0
