-- Each level with the seq that set it and the seq, if any, that replaced or cleared it.
WITH writes AS (
    SELECT venue, symbol, side, price, seq, arg_max(size, pos) AS size,
        lead(seq) OVER (PARTITION BY venue, symbol, side, price ORDER BY seq) AS next_write
    FROM l2_level_log
    GROUP BY venue, symbol, side, price, seq
)
SELECT w.venue, w.symbol, side, price, size, w.seq AS set_at, least(next_write, s.seq) AS gone_at
FROM writes w
ASOF LEFT JOIN (SELECT venue, symbol, seq FROM normalize_l2_feeds WHERE is_snapshot) s
    ON s.venue = w.venue AND s.symbol = w.symbol AND w.seq < s.seq
WHERE size > 0
