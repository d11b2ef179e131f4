-- Volumes per account.
SELECT * EXCLUDE (kind) RENAME (participant AS account) FROM participant_volumes WHERE kind = 'account'
