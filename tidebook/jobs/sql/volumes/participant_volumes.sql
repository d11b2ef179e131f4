-- The rounded volumes of the reported period for each kind of participant.
SELECT instrument, kind, participant, count(*) AS trades_count,
    round(coalesce(sum(volume) FILTER (liquidity_type = 'maker'), 0))::BIGINT AS maker_volume,
    round(coalesce(sum(volume) FILTER (liquidity_type = 'taker'), 0))::BIGINT AS taker_volume,
    round(coalesce(sum(volume), 0))::BIGINT AS total_volume
FROM account_legs UNPIVOT INCLUDE NULLS (participant FOR kind IN (account, owner, delegate, referrer))
WHERE ts >= '2022-08-23 00:00:00Z' AND ts < '2022-09-07 00:00:00Z'
GROUP BY ALL
