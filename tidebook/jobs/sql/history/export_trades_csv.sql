-- The trades as exported.
SELECT * EXCLUDE (id) REPLACE (
    price::DOUBLE AS price, quantity::DOUBLE AS quantity, maker_fee::DOUBLE AS maker_fee, taker_fee::DOUBLE AS taker_fee
)
FROM refresh_trades
