-- A breadth-first search from every referrer.
WITH RECURSIVE reached (root, account, level) USING KEY (root, account) AS (
    SELECT DISTINCT referrer, referrer, 0 FROM referral_events
    UNION ALL
    SELECT DISTINCT r.root, e.referee, r.level + 1
    FROM reached r
    JOIN referral_events e ON e.referrer = r.account
    ANTI JOIN recurring.reached seen ON seen.root = r.root AND seen.account = e.referee
)
SELECT root AS referrer, level, count(*) AS accounts FROM reached WHERE level > 0 GROUP BY ALL
