-- The notional per market and month.
SELECT market, date_trunc('month', ts)::DATE AS month, sum(notional)::DOUBLE AS volume FROM market_fills GROUP BY ALL
