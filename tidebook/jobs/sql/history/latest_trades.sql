-- The nine newest trades of each market.
SELECT market, (row_number() OVER (PARTITION BY market ORDER BY ts DESC, id DESC))::INT AS place, * EXCLUDE (market, id)
FROM refresh_trades
QUALIFY place <= 9
