-- The books after all messages received up to the end of each day.
WITH entries AS (
    SELECT l.*, m.received_at::DATE AS received, dense_rank() OVER (ORDER BY m.received_at::DATE, l.seq) AS turn
    FROM l2_level_log l
    JOIN normalize_l2_feeds m ON m.seq = l.seq
), applied AS (
    SELECT day, entries.*
    FROM (SELECT DISTINCT received AS day FROM entries)
    JOIN entries ON received <= day
    QUALIFY turn >= max(CASE WHEN is_snapshot THEN turn ELSE 0 END) OVER (PARTITION BY day, venue, symbol)
)
SELECT day, venue, symbol, side, price, arg_max(applied.size, (turn, pos)) AS size
FROM applied
GROUP BY day, venue, symbol, side, price
HAVING arg_max(applied.size, (turn, pos)) > 0
