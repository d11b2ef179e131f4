-- The quotes and the depth of each sample of the home books.
SELECT venue, symbol, ts, order_size, mid, buy, sell, bids, asks
FROM sampled_quotes
JOIN sampled_tops USING (venue, symbol, ts)
WHERE venue IN ('home_perps', 'home_spot')
