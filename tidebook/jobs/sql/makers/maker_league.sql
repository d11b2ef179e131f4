-- The mean of each account's readings per day.
SELECT *, (mean_bids + mean_asks) / nullif(sum(mean_bids + mean_asks) OVER (PARTITION BY symbol, day), 0) AS depth_share
FROM (
    SELECT symbol, day, account, avg(bids) AS mean_bids, avg(asks) AS mean_asks,
        avg((bids > 0 AND asks > 0)::INT) AS two_sided_share
    FROM maker_readings
    GROUP BY ALL
)
