-- The depth of the home books at each sample.
SELECT venue, symbol, ts, bids, asks FROM sampled_tops WHERE venue IN ('home_perps', 'home_spot')
