-- The median move of each instrument's longs and shorts.
SELECT instrument, side, count(*) AS positions, median(move_to_liquidation_pct) AS median_move_pct
FROM position_ranking
GROUP BY ALL
