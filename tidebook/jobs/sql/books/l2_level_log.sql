-- One row per entry of each book message, and one for a message without entries.
SELECT seq, pos::INT AS pos, venue, symbol, is_snapshot,
    CASE WHEN pos < len(bids) THEN 'bids' WHEN pos < len(bids) + len(asks) THEN 'asks' END AS side,
    entry.price, entry.size, ts
FROM (
    SELECT *, unnest(range(greatest(len(bids) + len(asks), 1))) AS pos, unnest(bids || asks) AS entry
    FROM normalize_l2_feeds
)
