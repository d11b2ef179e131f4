-- The mid and the resting notional of each sample.
SELECT venue, symbol, ts, date_trunc('minute', ts) AS minute,
    (max(price) FILTER (side = 'bids')::DOUBLE + min(price) FILTER (side = 'asks')) / 2 AS mid,
    sum(price::DECIMAL(20, 8) * size) FILTER (side = 'bids')::DOUBLE AS bids,
    sum(price::DECIMAL(20, 8) * size) FILTER (side = 'asks')::DOUBLE AS asks
FROM sampled_books
GROUP BY venue, symbol, ts
