-- The n-th cheapest unit of one book against the n-th dearest unit of another, wherever that gains.
WITH ladders AS (
    SELECT *, date_trunc('minute', ts) AS minute, regexp_extract(symbol, '^[^-/]*') AS asset,
        sum(size) OVER (PARTITION BY venue, symbol, seq, side ORDER BY if(side = 'asks', price, -price)) AS through
    FROM sampled_books
), matches AS (
    SELECT a.minute, a.venue AS buy_venue, a.symbol AS buy_symbol, b.venue AS sell_venue, b.symbol AS sell_symbol,
        a.price AS ask, b.price AS bid,
        least(a.through, b.through) - greatest(a.through - a.size, b.through - b.size) AS units
    FROM ladders a
    JOIN ladders b ON a.minute = b.minute AND a.asset = b.asset AND a.venue <> b.venue AND a.price < b.price
    WHERE a.side = 'asks' AND b.side = 'bids'
)
SELECT minute, buy_venue, buy_symbol, sell_venue, sell_symbol, min(ask) AS best_ask, max(bid) AS best_bid,
    sum(units)::DECIMAL(28, 6) AS quantity, sum((bid - ask)::DOUBLE * units::DOUBLE) AS profit
FROM matches
WHERE units > 0
GROUP BY ALL
