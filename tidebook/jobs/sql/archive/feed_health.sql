-- The hourly audit of each topic.
SELECT topic, date_trunc('hour', received_at) AS hour, count(*) AS messages,
    count(*) FILTER (type IS NULL) AS unreadable, count(*) - count(DISTINCT payload) AS repeats,
    count(*) FILTER (type IN ('l2snapshot', 'partial', 'l3snapshot', 'recent_trades')) AS snapshots,
    max(gap) AS longest_gap_us
FROM (
    SELECT *, epoch_us(received_at) - lag(epoch_us(received_at)) OVER (PARTITION BY topic ORDER BY received_at) AS gap
    FROM decoded_messages
)
GROUP BY ALL
