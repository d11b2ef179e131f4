-- Each trade as it was first sighted.
SELECT venue, market, trade_id, ts, side, price, size,
    count(*) OVER same_trade AS sightings, bool_and(type = 'recent_trades') OVER same_trade AS recovered
FROM trade_sightings
WHERE channel = 'trades' AND size IS NOT NULL
WINDOW same_trade AS (PARTITION BY venue, market, trade_id)
QUALIFY row_number() OVER (same_trade ORDER BY seq, pos) = 1
