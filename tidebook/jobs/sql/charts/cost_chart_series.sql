-- The swap router's mean cost per minute as series.
SELECT symbol, order_size, minute::DATE AS day, '$' || order_size // 1000 || 'K' AS label,
    list({epoch_ms: epoch_ms(minute), cost_pct: cost_pct} ORDER BY minute) AS points
FROM (SELECT symbol, order_size, minute, avg(cost_pct) AS cost_pct FROM cost_of_trade GROUP BY ALL)
GROUP BY symbol, order_size, day
