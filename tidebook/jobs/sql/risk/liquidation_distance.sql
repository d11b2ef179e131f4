-- The liquidation price of each base asset that an account is exposed to.
SELECT account, asset, quantity, nullif(greatest(-(health - maint) / maint * price, 0), 0) AS liquidation_price,
    move_to_liquidation_pct
FROM weighted_exposures
JOIN account_risk USING (account)
WHERE NOT is_quote AND quantity <> 0
