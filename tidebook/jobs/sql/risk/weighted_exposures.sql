-- Every account's exposure to every asset, plain and under both sets of weights.
SELECT *, quantity * price AS exposure,
    exposure * if(quantity > 0, init_asset_weight, init_liab_weight) AS init,
    exposure * if(quantity > 0, maint_asset_weight, maint_liab_weight) AS maint
FROM account_assets
