-- Each leg under the referrer that its account had at the time, beside the pair's fees, by month.
WITH turns AS (
    SELECT referee, ts, min(referrer) AS referrer FROM referral_events GROUP BY ALL
), items AS (
    SELECT t.referrer, t.referee, l.ts, 1 AS legs, l.volume, NULL AS fee
    FROM account_legs l
    ASOF JOIN turns t ON t.referee = l.account AND l.ts >= t.ts
    UNION ALL
    SELECT referrer, referee, ts, 0, NULL, fee FROM referral_events WHERE kind = 'fee'
)
SELECT referrer, referee, date_trunc('month', ts)::DATE AS month, sum(legs)::BIGINT AS legs,
    coalesce(sum(volume), 0)::DOUBLE AS volume, coalesce(sum(fee), 0) AS fees
FROM items
GROUP BY ALL
