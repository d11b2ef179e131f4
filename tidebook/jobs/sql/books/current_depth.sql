-- The best prices and the resting notional of each current book.
SELECT venue, symbol,
    max(price) FILTER (side = 'bids') AS best_bid, min(price) FILTER (side = 'asks') AS best_ask,
    (best_bid::DOUBLE + best_ask) / 2 AS mid,
    sum(notional) FILTER (side = 'bids')::DOUBLE AS bids, sum(notional) FILTER (side = 'asks')::DOUBLE AS asks
FROM current_ladder
GROUP BY venue, symbol
