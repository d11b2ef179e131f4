-- The positions with their share of open interest.
SELECT instrument, account, position_size,
    2 * abs(position_size) / sum(abs(position_size)) OVER (PARTITION BY instrument) AS oi_share,
    * EXCLUDE (instrument, account, position_size, liquidation_price, ts)
FROM positions_snapshot
