-- The funds in each spot market that an account has used.
SELECT account, asset,
    (base_total - base_free)::DECIMAL(28, 9) AS base_locked,
    base_free::DECIMAL(28, 9) AS base_unsettled,
    (quote_total - quote_free)::DECIMAL(28, 9) AS quote_locked,
    (quote_free + rebates)::DECIMAL(28, 9) AS quote_unsettled
FROM account_assets
WHERE NOT is_quote AND funds IS NOT NULL
