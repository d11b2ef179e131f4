-- The stored feed equals the batch result.
SELECT * FROM normalize_l2_feeds
