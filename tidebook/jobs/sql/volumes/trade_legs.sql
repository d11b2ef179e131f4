-- The legs as published.
SELECT * REPLACE (volume::DOUBLE AS volume) FROM account_legs
