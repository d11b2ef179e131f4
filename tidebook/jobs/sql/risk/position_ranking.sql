-- The longs and shorts of each instrument by size.
SELECT instrument, if(position_size > 0, 'long', 'short') AS side,
    row_number() OVER (PARTITION BY instrument, position_size > 0 ORDER BY abs(position_size) DESC, account) AS place,
    * EXCLUDE (instrument)
FROM export_positions_csv
