-- The notional of all fills per month.
SELECT date_trunc('month', ts)::DATE AS month, sum(price::DECIMAL(20, 8) * quantity)::DOUBLE AS volume
FROM perp_fills
GROUP BY ALL
