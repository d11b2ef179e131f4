-- Each pair with its earliest evidence.
SELECT referee, referrer, min(ts) AS first_seen FROM referral_events GROUP BY ALL
