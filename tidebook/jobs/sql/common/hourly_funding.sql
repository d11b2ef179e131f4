-- Funding rate, oracle price and open interest for every market and hour of the live group.
WITH readings AS (
    SELECT *, date_trunc('hour', ts) AS hour, (long_funding + short_funding) * 0.5 AS counter,
        min(ts) OVER in_hour AS first_ts, max(ts) OVER in_hour AS last_ts
    FROM perp_stats
    WHERE group_id = 'main.1'
    WINDOW in_hour AS (PARTITION BY market, date_trunc('hour', ts))
), hours AS (
    SELECT market, hour, avg(oracle_price) AS price, avg(open_interest) AS lots,
        max(counter) FILTER (ts = last_ts) - min(counter) FILTER (ts = first_ts) AS accrual
    FROM readings
    GROUP BY market, hour
)
SELECT market, hour,
    accrual / nullif(h.price, 0) / nullif(funding_divisor, 0) AS avg_funding_rate_pct,
    h.price AS avg_oracle_price,
    lots / 2 / nullif(oi_divisor, 0) AS avg_open_interest
FROM hours h
LEFT JOIN markets m ON m.perp_name = h.market
