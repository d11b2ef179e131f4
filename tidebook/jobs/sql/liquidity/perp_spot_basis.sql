-- The premium of each home perpetual over its spot market.
SELECT p.symbol AS perp_symbol, s.symbol AS spot_symbol, p.minute, p.mid AS perp_mid, s.mid AS spot_mid,
    100 * (p.mid - s.mid) / s.mid AS basis_pct
FROM sampled_tops p
JOIN sampled_tops s
    ON s.minute = p.minute AND regexp_extract(s.symbol, '^[^-/]*') = regexp_extract(p.symbol, '^[^-/]*')
WHERE p.venue = 'home_perps' AND s.venue = 'home_spot' AND p.mid IS NOT NULL AND s.mid IS NOT NULL
