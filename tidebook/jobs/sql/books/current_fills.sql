-- The exact notional that each order size takes from each current level.
SELECT venue, symbol, order_size, side, price, least(cumulative, order_size) - (cumulative - notional) AS fill
FROM current_ladder
JOIN order_sizes ON cumulative - notional < order_size
