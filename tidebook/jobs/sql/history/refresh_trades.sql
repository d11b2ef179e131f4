-- The trades of completed days.
SELECT id, * EXCLUDE (id, notional) FROM market_fills WHERE ts < '2022-09-08 00:00:00Z'
