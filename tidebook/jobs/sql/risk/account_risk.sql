-- Every account's risk measures.
WITH sums AS (
    SELECT account, sum(greatest(exposure, 0)) AS held, sum(greatest(-exposure, 0)) AS owed,
        sum(greatest(init, 0)) AS init_held, sum(greatest(-init, 0)) AS init_owed,
        sum(greatest(maint, 0)) AS maint_held, sum(greatest(-maint, 0)) AS maint_owed,
        sum(maint) FILTER (is_quote) AS quote_health, sum(maint) FILTER (NOT is_quote) AS base_health
    FROM weighted_exposures
    GROUP BY account
)
SELECT account, maint_held - maint_owed AS health, (held - owed)::DOUBLE AS equity, held::DOUBLE AS assets,
    owed::DOUBLE AS liabilities, CASE WHEN held > owed THEN owed / (held - owed) END AS leverage,
    100 * (init_held / nullif(init_owed, 0) - 1) AS init_health_ratio,
    100 * (maint_held / nullif(maint_owed, 0) - 1) AS maint_health_ratio,
    100 * (-quote_health / nullif(base_health, 0) - 1) AS move_to_liquidation_pct
FROM sums
