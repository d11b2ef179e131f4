-- The trade messages that are archived.
SELECT seq, venue, market, payload, received_at
FROM decoded_messages
WHERE channel = 'trades' AND market IS NOT NULL AND type IN ('recent_trades', 'trade')
