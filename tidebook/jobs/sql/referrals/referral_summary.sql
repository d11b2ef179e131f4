-- Each referrer's referees and fees.
SELECT referrer, count(DISTINCT referee) AS referees, sum(fee) FILTER (kind = 'fee') AS fees
FROM referral_events
GROUP BY referrer
