-- The nine newest funding hours of each market.
SELECT * FROM refresh_funding_rates QUALIFY row_number() OVER (PARTITION BY market ORDER BY hour DESC) <= 9
