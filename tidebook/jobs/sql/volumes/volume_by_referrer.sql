-- Volumes per referrer, with its codes.
SELECT v.* EXCLUDE (kind) RENAME (participant AS referrer), referrer_ids
FROM participant_volumes v
LEFT JOIN margin_accounts ON account = participant
WHERE kind = 'referrer'
