-- Each event of the completed days as it was last read.
SELECT market, * EXCLUDE (market, ts), min(ts) OVER same_event AS first_ts, ts
FROM refresh_trades
WINDOW same_event AS (PARTITION BY market, id)
QUALIFY ts = max(ts) OVER same_event
