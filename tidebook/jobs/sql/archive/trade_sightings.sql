-- Every trade with a market, id, time, side and price, whether sent live or in a catch-up list.
WITH listed AS (
    SELECT seq, venue, channel, type, unnest(trades) AS trade, generate_subscripts(trades, 1) AS pos
    FROM (
        SELECT *, CASE type WHEN 'trade' THEN [doc] ELSE json_extract(doc, '$.trades[*]') END AS trades
        FROM decoded_messages
        WHERE type IN ('trade', 'recent_trades')
    )
)
SELECT seq, pos, venue, channel, type, trade ->> 'market' AS market, trade ->> 'id' AS trade_id,
    TRY_CAST(trade ->> 'timestamp' AS TIMESTAMPTZ) AS ts, trade ->> 'side' AS side,
    TRY_CAST(trade ->> 'price' AS DECIMAL(18, 8)) AS price, TRY_CAST(trade ->> 'size' AS DECIMAL(18, 6)) AS size
FROM listed
WHERE market IS NOT NULL AND trade_id IS NOT NULL AND ts IS NOT NULL AND price IS NOT NULL AND side IN ('buy', 'sell')
