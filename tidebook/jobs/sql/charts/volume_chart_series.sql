-- The monthly volumes as series.
SELECT market AS label, list({epoch_ms: epoch_ms(month), volume: volume} ORDER BY month) AS points
FROM (SELECT * FROM monthly_volume_by_market UNION ALL SELECT 'Total', * FROM monthly_volume)
GROUP BY market
