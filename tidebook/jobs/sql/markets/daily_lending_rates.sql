-- The daily means of the live group's lending gauges.
SELECT asset, ts::DATE AS day, 100 * avg(deposit_rate) AS deposit_rate_pct, 100 * avg(borrow_rate) AS borrow_rate_pct,
    avg(total_deposits) AS total_deposits, avg(total_borrows) AS total_borrows
FROM lending_stats
WHERE group_id = 'main.1'
GROUP BY ALL
