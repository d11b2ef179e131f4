-- Each listed asset's lending pool: its users, totals, utilisation and latest rates.
WITH pools AS (
    SELECT asset, count(*) FILTER (deposits <> 0) AS depositors, count(*) FILTER (borrows <> 0) AS borrowers,
        sum(abs(deposits)) AS total_deposits, sum(abs(borrows)) AS total_borrows
    FROM balances_snapshot
    GROUP BY asset
), last_readings AS (
    SELECT *
    FROM lending_stats
    WHERE group_id = 'main.1' AND deposit_rate IS NOT NULL AND borrow_rate IS NOT NULL AND ts <= '2022-09-08 12:00:00Z'
    QUALIFY ts = max(ts) OVER (PARTITION BY asset)
), rates AS (
    SELECT asset, ts AS rates_at, 100 * avg(deposit_rate) AS deposit_rate_pct, 100 * avg(borrow_rate) AS borrow_rate_pct
    FROM last_readings
    GROUP BY asset, ts
)
SELECT asset, is_quote, coalesce(depositors, 0) AS depositors, coalesce(borrowers, 0) AS borrowers,
    total_deposits, total_borrows, 100 * (total_borrows / nullif(total_deposits, 0)) AS utilization_pct,
    rates_at, deposit_rate_pct, borrow_rate_pct
FROM spot_assets
LEFT JOIN pools USING (asset)
LEFT JOIN rates USING (asset)
