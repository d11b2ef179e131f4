-- The swap router's usable answers.
SELECT regexp_extract_all(url, '[?&]id=([^&#]*)', 1)[1] AS symbol,
    TRY_CAST(regexp_extract(url, '[?&]vsAmount=([^&#]*)', 1) AS BIGINT) AS order_size,
    polled_at, TRY_CAST(response ->> '$.data.price' AS DOUBLE) AS price
FROM quote_log
WHERE status = 200 AND polled_at >= '2022-08-24 00:00:00Z' AND symbol IS NOT NULL AND isfinite(price)
