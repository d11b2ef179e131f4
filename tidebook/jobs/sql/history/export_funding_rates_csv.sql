-- The funding hours as exported.
SELECT * EXCLUDE (hour), hour FROM refresh_funding_rates
