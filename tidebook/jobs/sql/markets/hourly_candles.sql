-- Candles of the events as they were first read.
SELECT market, date_trunc('hour', ts) AS hour,
    first(price ORDER BY ts, id) AS open, max(price) AS high, min(price) AS low, last(price ORDER BY ts, id) AS close,
    count(*) AS trades, sum(quantity)::DECIMAL(28, 6) AS base_volume, sum(notional)::DOUBLE AS quote_volume
FROM (SELECT * FROM market_fills WHERE notional IS NOT NULL QUALIFY ts = min(ts) OVER (PARTITION BY market, id))
GROUP BY ALL
