-- Buy price, sell price and spread of each sample and order size.
WITH ladder AS (
    SELECT *, price::DECIMAL(20, 8) * size AS notional,
        sum(price::DECIMAL(20, 8) * size)
            OVER (PARTITION BY seq, side ORDER BY CASE side WHEN 'bids' THEN -price ELSE price END) AS cumulative
    FROM sampled_books
), filled AS (
    SELECT venue, symbol, ts, order_size, side,
        CASE WHEN max(cumulative) >= order_size THEN
            sum(price * (least(cumulative, order_size) - (cumulative - notional)))
        END AS cost
    FROM ladder
    JOIN order_sizes ON cumulative - notional < order_size
    GROUP BY venue, symbol, ts, order_size, side
)
SELECT venue, symbol, ts, order_size,
    max(cost) FILTER (side = 'asks') / order_size AS buy, max(cost) FILTER (side = 'bids') / order_size AS sell,
    (max(cost) FILTER (side = 'asks') - max(cost) FILTER (side = 'bids')) / order_size / buy * 100 AS spread_pct
FROM filled
GROUP BY venue, symbol, ts, order_size
