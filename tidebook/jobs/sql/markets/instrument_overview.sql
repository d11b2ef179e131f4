-- Each perpetual market's published trades, liquidations, positions and samples.
SELECT perp_name AS instrument, t.*, l.*, p.*, s.*
FROM markets,
    (SELECT count(*) AS trades, coalesce(sum(r.price::DECIMAL(20, 8) * quantity), 0)::DOUBLE AS volume
     FROM refresh_trades r WHERE market = perp_name) t,
    (SELECT count(*) AS liquidations FROM refresh_liquidations WHERE market = perp_name) l,
    (SELECT count(*) AS positions, coalesce(sum(abs(position_size)), 0) / 2 AS open_interest
     FROM positions_snapshot WHERE positions_snapshot.instrument = perp_name) p,
    (SELECT count(*) AS samples, avg(bids) AS mean_bids, avg(asks) AS mean_asks, avg(mid) AS mean_mid
     FROM sampled_tops WHERE venue = 'home_perps' AND symbol = perp_name) s
WHERE perp_name IS NOT NULL
