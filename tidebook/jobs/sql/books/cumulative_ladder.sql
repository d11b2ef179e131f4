-- The current books as ladders.
SELECT venue, symbol, side, place::INT AS place, price, size, notional::DOUBLE AS notional,
    cumulative::DOUBLE AS cumulative_notional
FROM current_ladder
