-- Each maker's depth by minute as series.
SELECT symbol, account, minute::DATE AS day, label,
    list({epoch_ms: epoch_ms(minute), depth: depth} ORDER BY minute) AS points
FROM maker_depth_by_minute UNPIVOT (depth FOR label IN (bids AS 'Bids', asks AS 'Asks'))
GROUP BY ALL
