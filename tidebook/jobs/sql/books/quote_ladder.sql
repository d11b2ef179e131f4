-- Buy and sell prices on the current books, where a side fills the whole order.
WITH filled AS (
    SELECT venue, symbol, order_size, side,
        CASE WHEN sum(fill) = order_size THEN sum(price * fill::DOUBLE) / order_size END AS price
    FROM current_fills
    GROUP BY venue, symbol, order_size, side
)
SELECT venue, symbol, order_size, best_bid, best_ask, mid,
    max(price) FILTER (side = 'asks') AS buy, max(price) FILTER (side = 'bids') AS sell
FROM filled
JOIN current_depth USING (venue, symbol)
GROUP BY ALL
