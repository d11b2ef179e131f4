-- Each position in the highest band whose lower edge its liquidation price reaches, compared without dividing.
WITH banded AS (
    SELECT account, perp_name, position_size, price, max(band)::INT AS band_pct
    FROM weighted_exposures
    JOIN account_risk USING (account)
    JOIN range(-100, 101, 5) bands (band) ON 100 * (maint - health) * sign(maint) >= (100 + band) * abs(maint)
    WHERE position_size <> 0 AND (maint - health) * sign(maint) > 0
    GROUP BY ALL
)
SELECT perp_name AS instrument, if(position_size > 0, 'long', 'short') AS side, band_pct, count(*) AS positions,
    sum(abs(position_size) * price)::DOUBLE AS notional
FROM banded
GROUP BY ALL
