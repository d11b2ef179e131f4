-- The entries that change a resting order.
SELECT * EXCLUDE (type, is_repeat) FROM order_entries WHERE type <> 'fill'
