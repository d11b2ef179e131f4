-- The perpetual markets and the live spot markets.
SELECT instrument, kind, regexp_extract(instrument, '^[^-/]*') AS base_asset, address
FROM (
    SELECT perp_name AS instrument, 'perp' AS kind, address FROM markets WHERE perp_name IS NOT NULL
    UNION ALL
    SELECT spot.spot_name, 'spot', spot.address
    FROM (SELECT unnest(spot_markets) AS spot FROM markets)
    WHERE spot.deprecated IS NOT TRUE
)
WHERE address <> repeat('1', 32)
