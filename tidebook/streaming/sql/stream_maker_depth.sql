-- The orders whose last row follows their symbol's last snapshot and does not remove them.
WITH last_rows AS (
    SELECT *
    FROM order_deltas
    QUALIFY row_number() OVER (PARTITION BY symbol, account, side, order_id ORDER BY ts DESC, delta_id DESC) = 1
        AND ts >= coalesce(max(ts) FILTER (is_snapshot) OVER (PARTITION BY symbol), ts)
)
SELECT symbol, account, count(*) AS orders,
    coalesce(sum(price::DECIMAL(20, 8) * amount) FILTER (side = 'bids'), 0)::DOUBLE AS bids,
    coalesce(sum(price::DECIMAL(20, 8) * amount) FILTER (side = 'asks'), 0)::DOUBLE AS asks
FROM last_rows
WHERE price <> 0 AND account IS NOT NULL
GROUP BY ALL
