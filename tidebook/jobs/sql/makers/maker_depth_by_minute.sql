-- The mean of each account's readings per minute.
SELECT symbol, account, date_trunc('minute', ts) AS minute, avg(bids) AS bids, avg(asks) AS asks
FROM maker_readings
GROUP BY ALL
