-- The depth history as series.
SELECT venue, symbol, ts::DATE AS day, label,
    list({epoch_ms: epoch_ms(date_trunc('second', ts)), depth: depth} ORDER BY ts) AS points
FROM depth_history UNPIVOT INCLUDE NULLS (depth FOR label IN (bids AS 'Bids', asks AS 'Asks'))
GROUP BY ALL
