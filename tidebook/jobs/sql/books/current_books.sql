-- The levels that nothing has replaced or cleared.
SELECT venue, symbol, side, price, size FROM level_lifetimes WHERE gone_at IS NULL
