-- The order-level messages that are archived.
SELECT seq, venue, market, payload, received_at
FROM decoded_messages
WHERE channel = 'level3' AND market IS NOT NULL AND type IN ('l3snapshot', 'open', 'fill', 'change', 'done')
