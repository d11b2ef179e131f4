-- Total slippage with one column per order size.
SELECT list_position(['home_perps', 'rival_perps', 'home_spot', 'rival_spot'], venue) AS venue_place,
    venue, symbol, regexp_extract(symbol, '^[^-/]*') AS base_asset,
    max(total_slippage_pct) FILTER (order_size = 1000) AS pct_1k,
    max(total_slippage_pct) FILTER (order_size = 10000) AS pct_10k,
    max(total_slippage_pct) FILTER (order_size = 25000) AS pct_25k,
    max(total_slippage_pct) FILTER (order_size = 50000) AS pct_50k,
    max(total_slippage_pct) FILTER (order_size = 100000) AS pct_100k
FROM slippage_matrix
GROUP BY venue, symbol
