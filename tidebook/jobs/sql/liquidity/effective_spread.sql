-- Each live trade against the latest sample of its book.
WITH trades AS (
    SELECT * FROM trade_sightings WHERE type = 'trade'
    QUALIFY row_number() OVER (PARTITION BY venue, market, trade_id ORDER BY seq) = 1
)
SELECT t.venue, market, trade_id, t.ts, side, price, s.ts AS sample_ts, mid,
    CASE side WHEN 'buy' THEN 200 ELSE -200 END * (price - mid) / mid AS effective_spread_pct
FROM trades t
ASOF LEFT JOIN sampled_tops s ON s.venue = t.venue AND s.symbol = t.market AND t.ts >= s.ts
