-- Every account's amounts of every listed asset, in whole tokens.
WITH units AS (
    SELECT *, max(unit) FILTER (is_quote) OVER () AS quote_unit
    FROM (SELECT *, ('1e-' || decimals)::DECIMAL(10, 9) AS unit FROM markets)
), slots AS (
    SELECT account, generate_subscripts(deposits, 1) - 1 AS market_index, unnest(deposits) AS deposits,
        unnest(borrows) AS borrows, unnest(perp_lots) AS lots, unnest(perp_quote) AS perp_quote,
        unnest(open_orders) AS funds
    FROM margin_accounts
), tokens AS (
    SELECT *,
        coalesce(funds.base_free, 0) * unit AS base_free, coalesce(funds.base_total, 0) * unit AS base_total,
        coalesce(funds.quote_free, 0) * quote_unit AS quote_free,
        coalesce(funds.quote_total, 0) * quote_unit AS quote_total,
        coalesce(funds.referrer_rebates, 0) * quote_unit AS rebates,
        if(perp_name IS NULL, 0, lots * unit * coalesce(base_lot_size, 0))::DECIMAL(28, 9) AS position_size
    FROM slots
    JOIN units USING (market_index)
), quote_funds AS (
    SELECT account, sum(quote_free + rebates) AS all_free, sum(quote_total + rebates) AS all_total,
        sum(perp_quote) AS all_perp_quote
    FROM tokens
    WHERE NOT is_quote
    GROUP BY account
)
SELECT *,
    if(is_quote, all_free, base_free)::DECIMAL(28, 9) AS unsettled,
    (deposits - borrows + if(is_quote, all_total, base_total - base_free))::DECIMAL(28, 9) AS net,
    (deposits - borrows + if(is_quote, all_total + all_perp_quote, base_total + position_size))::DECIMAL(28, 9)
        AS quantity
FROM tokens
JOIN quote_funds USING (account)
