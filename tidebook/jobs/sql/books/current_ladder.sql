-- The current levels, best first, with their exact notional and its running total.
SELECT *, row_number() OVER best_first AS place, price::DECIMAL(20, 8) * size AS notional,
    sum(price::DECIMAL(20, 8) * size) OVER best_first AS cumulative
FROM current_books
WINDOW best_first AS (PARTITION BY venue, symbol, side ORDER BY CASE side WHEN 'bids' THEN -price ELSE price END)
