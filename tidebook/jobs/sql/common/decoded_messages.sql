-- Each landed message with its parsed payload and its top-level type and market.
SELECT *,
    CASE WHEN json_type(doc, '$.type') = 'VARCHAR' THEN doc ->> '$.type' END AS type,
    CASE WHEN json_type(doc, '$.market') = 'VARCHAR' THEN doc ->> '$.market' END AS market
FROM (SELECT *, TRY_CAST(payload AS JSON) AS doc FROM feed_messages)
