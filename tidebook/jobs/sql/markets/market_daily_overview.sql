-- Each market's day from fills, liquidations and gauges.
WITH trading AS (
    SELECT market, ts::DATE AS day, count(*) AS trades, list_unique(list(maker) || list(taker)) AS traders,
        sum(notional) AS volume, sum(notional * (maker_fee + taker_fee)) AS net_fees
    FROM market_fills
    GROUP BY ALL
), liquidated AS (
    SELECT market, ts::DATE AS day, count(*) AS liquidations, sum(notional) AS notional
    FROM market_liquidations
    GROUP BY ALL
), gauged AS (
    SELECT market, ts::DATE AS day, avg(open_interest) AS lots FROM perp_stats WHERE group_id = 'main.1' GROUP BY ALL
)
SELECT market, day, coalesce(trades, 0) AS trades, coalesce(traders, 0)::BIGINT AS traders,
    coalesce(volume, 0)::DOUBLE AS volume, coalesce(net_fees, 0)::DOUBLE AS net_fees,
    coalesce(liquidations, 0) AS liquidations, coalesce(notional, 0)::DOUBLE AS liquidated_notional,
    lots / 2 / nullif(oi_divisor, 0) AS avg_open_interest
FROM trading
FULL JOIN liquidated USING (market, day)
FULL JOIN gauged USING (market, day)
JOIN markets ON perp_name = market
