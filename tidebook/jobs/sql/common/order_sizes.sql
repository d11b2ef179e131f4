-- The order sizes that books are priced at.
SELECT unnest([1000, 10000, 25000, 50000, 100000])::BIGINT AS order_size
