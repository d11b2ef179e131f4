-- Volumes per delegate.
SELECT * EXCLUDE (kind) RENAME (participant AS delegate) FROM participant_volumes WHERE kind = 'delegate'
