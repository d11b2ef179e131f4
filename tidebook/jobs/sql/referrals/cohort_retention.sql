-- The trading referees of each cohort on the full triangle of weeks.
WITH grid AS (
    SELECT a.referrer, a.week AS cohort, b.week
    FROM referrer_weeks a
    JOIN referrer_weeks b ON b.referrer = a.referrer AND b.week >= a.week
), traded AS (
    SELECT referrer, referee, cohort, week
    FROM referral_cohorts
    JOIN (SELECT unnest([maker, taker]) AS referee, date_trunc('week', ts)::DATE AS week FROM perp_fills)
        USING (referee)
    WHERE referee IN (SELECT account FROM margin_accounts)
)
SELECT referrer, cohort, ((cohort - DATE '2022-07-25') // 7)::INT AS cohort_index,
    ((week - cohort) // 7)::INT AS week_offset, count(DISTINCT referee) AS active_traders
FROM grid
LEFT JOIN traded USING (referrer, cohort, week)
GROUP BY ALL
