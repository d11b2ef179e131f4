-- The book with the lowest spread per asset, minute and order size.
SELECT base_asset, minute, order_size, count(*) OVER rivals AS books, venue, symbol, spread_pct
FROM (
    SELECT *, regexp_extract(symbol, '^[^-/]*') AS base_asset, date_trunc('minute', ts) AS minute
    FROM sampled_quotes
    WHERE spread_pct IS NOT NULL
)
WINDOW rivals AS (PARTITION BY base_asset, minute, order_size)
QUALIFY row_number() OVER (rivals ORDER BY round(spread_pct, 6), venue, symbol) = 1
