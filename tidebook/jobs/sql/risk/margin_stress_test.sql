-- Every account revalued under every scenario, in hundredths.
WITH scenarios AS (
    SELECT if(is_quote, '*', asset) AS shocked, unnest([-50, -30, -20, -10, 0, 10, 20, 30, 50]) AS shock_pct
    FROM markets
), revalued AS (
    SELECT shocked, shock_pct, account, sum(maint) AS current_health, sum(maint * factor) AS health,
        sum(exposure * factor) AS equity, sum(greatest(-exposure * factor, 0)) AS owed
    FROM (
        SELECT *, 100 + if(NOT is_quote AND shocked IN ('*', asset), shock_pct, 0) AS factor
        FROM weighted_exposures, scenarios
    )
    GROUP BY ALL
)
SELECT shocked, shock_pct, count(*) FILTER (health < 0) AS liquidatable,
    count(*) FILTER (health < 0 AND current_health >= 0) AS newly_liquidatable,
    coalesce(sum(owed) FILTER (health < 0), 0) / 100 AS liabilities_at_risk,
    count(*) FILTER (equity < 0) AS insolvent, coalesce(sum(-equity) FILTER (equity < 0), 0) / 100 AS bad_debt
FROM scenarios
LEFT JOIN revalued USING (shocked, shock_pct)
GROUP BY ALL
