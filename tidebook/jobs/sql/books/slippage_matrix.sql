-- Slippage against the mid on the current books.
SELECT venue, symbol, order_size,
    100 * (buy - mid) / buy AS buy_slippage_pct,
    100 * (mid - sell) / mid AS sell_slippage_pct,
    buy_slippage_pct + sell_slippage_pct AS total_slippage_pct
FROM quote_ladder
