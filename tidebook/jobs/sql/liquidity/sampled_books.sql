-- The whole book after every message, kept for the first message of each minute that leaves any level.
SELECT m.venue, m.symbol, seq, ts, side, price, size
FROM normalize_l2_feeds m
JOIN level_lifetimes l
    ON l.venue = m.venue AND l.symbol = m.symbol AND set_at <= seq AND seq < coalesce(gone_at, 9223372036854775807)
QUALIFY seq = min(seq) OVER (PARTITION BY m.venue, m.symbol, date_trunc('minute', ts))
