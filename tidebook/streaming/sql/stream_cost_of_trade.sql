-- Each asset's and size's lowest price in its latest poll, against that poll's best.
SELECT symbol, order_size, polled_at, price, best, 100 * (price - best) / nullif(price, 0) AS cost_pct
FROM (SELECT *, min(price) OVER (PARTITION BY symbol, polled_at) AS best FROM swap_quotes)
WHERE order_size IN (10000, 25000, 50000, 100000)
QUALIFY row_number() OVER (PARTITION BY symbol, order_size ORDER BY polled_at DESC, price) = 1
