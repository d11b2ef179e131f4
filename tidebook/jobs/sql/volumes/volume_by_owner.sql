-- Volumes per signing wallet.
SELECT * EXCLUDE (kind) RENAME (participant AS owner) FROM participant_volumes WHERE kind = 'owner'
