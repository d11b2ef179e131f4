-- The stored books equal the batch result.
SELECT * FROM current_books
