-- The pairs whose referee first deposited in a reported week.
SELECT referrer, referee, week AS cohort
FROM export_referrals_csv
JOIN (
    SELECT account AS referee, date_trunc('week', min(ts))::DATE AS week
    FROM transfers
    WHERE side = 'Deposit' AND group_id = 'main.1'
    GROUP BY account
) USING (referee)
JOIN referrer_weeks USING (referrer, week)
