-- Legs and volumes per day, instrument and account.
SELECT ts::DATE AS day, instrument, account, count(*) AS trades_count,
    coalesce(sum(volume) FILTER (liquidity_type = 'maker'), 0)::DOUBLE AS maker_volume,
    coalesce(sum(volume) FILTER (liquidity_type = 'taker'), 0)::DOUBLE AS taker_volume
FROM account_legs
GROUP BY ALL
