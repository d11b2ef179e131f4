-- Each probe against the best price of its poll.
SELECT symbol, order_size, polled_at, date_trunc('minute', polled_at) AS minute,
    100 * (price - min(price) OVER (PARTITION BY symbol, polled_at)) / nullif(price, 0) AS cost_pct
FROM swap_quotes
QUALIFY order_size IN (10000, 25000, 50000, 100000)
