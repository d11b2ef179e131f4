-- Least squares of log spread on log order size.
SELECT venue, symbol, count(*) AS points,
    regr_slope(ln(spread_pct), ln(order_size / 10000)) AS exponent,
    exp(regr_intercept(ln(spread_pct), ln(order_size / 10000))) AS spread_at_10k_pct
FROM sampled_quotes
WHERE spread_pct > 0
GROUP BY venue, symbol
HAVING count(DISTINCT order_size) >= 2
