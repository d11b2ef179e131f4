-- Each pair with its first evidence and its fees.
SELECT referrer, referee, min(ts) AS first_seen, count(*) FILTER (kind = 'fee') AS accruals,
    coalesce(sum(fee) FILTER (kind = 'fee'), 0) AS fees
FROM referral_events
GROUP BY ALL
