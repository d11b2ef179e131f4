-- The change in each account's level from the baseline hour to the latest.
WITH levels AS (
    SELECT account, date_hour,
        max(spot_value + perp_value + open_orders_value - transfer_balance)::DECIMAL(28, 9) AS level
    FROM account_performance
    GROUP BY ALL
)
SELECT l.account, l.level AS latest_level, coalesce(b.level, 0) AS baseline_level,
    (latest_level - baseline_level)::DECIMAL(28, 9) AS pnl
FROM (SELECT * FROM levels QUALIFY date_hour = max(date_hour) OVER ()) l
LEFT JOIN (
    SELECT * FROM levels WHERE date_hour <= '2022-08-09 00:00:00Z' QUALIFY date_hour = max(date_hour) OVER ()
) b USING (account)
