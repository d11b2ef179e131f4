-- Fees, active referees and new referees on the full grid.
SELECT w.referrer, week, round(coalesce(sum(fee), 0), 2)::DECIMAL(28, 2) AS fees,
    count(DISTINCT referee) AS active_referrals,
    (SELECT count(*) FROM referral_cohorts c WHERE c.referrer = w.referrer AND cohort = week) AS new_referrals
FROM referrer_weeks w
LEFT JOIN referral_events e ON e.referrer = w.referrer AND date_trunc('week', ts)::DATE = week AND kind = 'fee'
GROUP BY w.referrer, week
