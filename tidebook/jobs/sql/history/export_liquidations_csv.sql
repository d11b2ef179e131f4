-- The liquidations as exported.
SELECT * EXCLUDE (id) FROM refresh_liquidations
