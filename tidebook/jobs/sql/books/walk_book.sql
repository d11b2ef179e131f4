-- What each order size takes from each current level.
SELECT * REPLACE (fill::DOUBLE AS fill) FROM current_fills
