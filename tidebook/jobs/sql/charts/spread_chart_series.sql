-- The spread history as series.
SELECT venue, symbol, order_size, '$' || order_size // 1000 || 'K' AS label,
    list({epoch_ms: epoch_ms(date_trunc('second', ts)), spread_pct: spread_pct} ORDER BY ts) AS points
FROM spread_history
GROUP BY venue, symbol, order_size
