-- The nine newest liquidations of each market.
SELECT market, (row_number() OVER newest)::INT AS place, * EXCLUDE (market, id)
FROM refresh_liquidations
WINDOW newest AS (
    PARTITION BY market ORDER BY ts DESC, id DESC, price, quantity, liquidatee, liquidator, liquidation_fee
)
QUALIFY place <= 9
