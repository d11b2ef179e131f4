-- Every referrer with each of the seven reported weeks.
SELECT referrer, unnest([DATE '2022-07-25' + 7 * n::INT FOR n IN range(7)]) AS week
FROM (SELECT DISTINCT referrer FROM referral_events)
