-- The liquidations of completed days.
SELECT * EXCLUDE (notional) FROM market_liquidations WHERE ts < '2022-09-08 00:00:00Z'
