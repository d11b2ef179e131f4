-- What each maker's fills had gained 1, 10 and 60 minutes later, at the market's last price by then.
WITH fills AS (
    SELECT *
    FROM market_fills
    WHERE price > 0 AND quantity > 0 AND taker_side IN ('buy', 'sell')
    QUALIFY ts = min(ts) OVER (PARTITION BY market, id)
), deadlines AS (
    SELECT *, ts + to_minutes(horizon_minutes) AS deadline
    FROM (SELECT *, unnest([1, 10, 60]) AS horizon_minutes, max(ts) OVER (PARTITION BY market) AS last_ts FROM fills)
), marked AS (
    SELECT d.*, (price - mark)::DECIMAL(20, 8) * if(taker_side = 'buy', quantity, -quantity) AS gain
    FROM deadlines d
    ASOF JOIN (SELECT market, ts, arg_max(price, id) AS mark FROM fills GROUP BY ALL) m
        ON m.market = d.market AND m.ts <= d.deadline
    WHERE maker IS NOT NULL AND deadline <= last_ts
)
SELECT maker, market AS instrument, date_trunc('month', ts)::DATE AS month, horizon_minutes, count(*) AS fills,
    sum(notional)::DOUBLE AS volume, sum(gain)::DOUBLE AS markout, 100 * markout / volume AS markout_pct
FROM marked
GROUP BY 1, 2, 3, 4
