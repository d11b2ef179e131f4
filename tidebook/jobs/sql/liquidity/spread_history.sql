-- The spreads of the home books at each sample.
SELECT venue, symbol, ts, order_size, spread_pct FROM sampled_quotes WHERE venue IN ('home_perps', 'home_spot')
