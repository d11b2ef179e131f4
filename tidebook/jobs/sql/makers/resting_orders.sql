-- The orders left at the end of each day.
SELECT symbol, day, account, side, order_id, price, amount, set_at AS updated_at
FROM order_lifetimes
WHERE gone_at IS NULL
