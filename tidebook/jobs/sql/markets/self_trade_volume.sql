-- The volume within one account or one wallet.
SELECT market, date_trunc('month', ts)::DATE AS month, coalesce(sum(notional), 0)::DOUBLE AS volume,
    coalesce(sum(notional) FILTER (maker = taker), 0)::DOUBLE AS same_account_volume,
    coalesce(sum(notional) FILTER (maker <> taker AND m.owner = t.owner), 0)::DOUBLE AS same_owner_volume,
    (same_account_volume + same_owner_volume) / nullif(volume, 0) AS self_trade_share
FROM market_fills
LEFT JOIN margin_accounts m ON m.account = maker
LEFT JOIN margin_accounts t ON t.account = taker
GROUP BY market, month
