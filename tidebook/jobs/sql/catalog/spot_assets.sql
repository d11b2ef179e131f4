-- The assets with a live spot market, and the quote asset.
SELECT asset, is_quote
FROM markets
WHERE is_quote OR len(list_filter(spot_markets, lambda spot: spot.deprecated IS NOT TRUE)) > 0
