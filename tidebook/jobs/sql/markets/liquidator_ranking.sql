-- Each month's liquidators by notional.
SELECT month, row_number() OVER (PARTITION BY month ORDER BY taken DESC, liquidator) AS place,
    liquidator, liquidations, liquidatees, taken::DOUBLE AS notional, fee_income
FROM (
    SELECT date_trunc('month', ts)::DATE AS month, liquidator, count(*) AS liquidations,
        count(DISTINCT liquidatee) AS liquidatees, coalesce(sum(notional), 0) AS taken,
        coalesce(sum(notional * liquidation_fee), 0)::DOUBLE AS fee_income
    FROM (SELECT DISTINCT * FROM market_liquidations WHERE liquidator IS NOT NULL)
    GROUP BY ALL
)
