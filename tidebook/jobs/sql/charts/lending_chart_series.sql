-- The daily lending measures as series.
SELECT asset, label, list({epoch_ms: epoch_ms(day), value: value} ORDER BY day) AS points
FROM daily_lending_rates
    UNPIVOT INCLUDE NULLS (value FOR label IN (deposit_rate_pct, borrow_rate_pct, total_deposits, total_borrows))
GROUP BY ALL
