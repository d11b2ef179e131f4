-- The best resting levels after every message, where they differ from those after the message before it.
WITH tops AS (
    SELECT m.seq, m.venue, m.symbol, m.ts,
        max(price) FILTER (side = 'bids') AS best_bid, arg_max(size, price) FILTER (side = 'bids') AS bid_size,
        min(price) FILTER (side = 'asks') AS best_ask, arg_min(size, price) FILTER (side = 'asks') AS ask_size
    FROM normalize_l2_feeds m
    LEFT JOIN level_lifetimes l
        ON l.venue = m.venue AND l.symbol = m.symbol AND set_at <= seq AND seq < coalesce(gone_at, 9223372036854775807)
    GROUP BY ALL
)
SELECT *
FROM tops
WINDOW book AS (PARTITION BY venue, symbol ORDER BY seq)
QUALIFY best_bid IS DISTINCT FROM lag(best_bid) OVER book OR bid_size IS DISTINCT FROM lag(bid_size) OVER book
    OR best_ask IS DISTINCT FROM lag(best_ask) OVER book OR ask_size IS DISTINCT FROM lag(ask_size) OVER book
