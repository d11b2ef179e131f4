-- Each leg covers a range of its side's units, and a buy is closed against the sells whose ranges it overlaps.
WITH fills AS (
    SELECT *, min(ts) OVER (PARTITION BY market, id) AS first_ts
    FROM market_fills
    QUALIFY row_number() OVER (PARTITION BY market, id ORDER BY ts DESC) = 1
), legs AS (
    SELECT unnest([maker, taker]) AS account, market AS instrument, first_ts, first_ts::DATE AS day, id,
        unnest([taker_side = 'sell', taker_side = 'buy']) AS is_buy, price::DECIMAL(20, 8) AS price,
        if(maker = taker, 0, quantity) AS traded, notional * unnest([maker_fee, taker_fee]) AS fee
    FROM fills
    WHERE price IS NOT NULL AND quantity > 0 AND taker_side IN ('buy', 'sell')
), lots AS (
    SELECT *, sum(traded) OVER (PARTITION BY account, instrument, is_buy ORDER BY first_ts, id) AS high,
        high - traded AS low
    FROM legs
    WHERE account IS NOT NULL
), profits AS (
    SELECT b.account, b.instrument, greatest(b.day, s.day) AS day,
        sum((s.price - b.price) * (least(b.high, s.high) - greatest(b.low, s.low))) AS pnl
    FROM lots b
    JOIN lots s ON s.account = b.account AND s.instrument = b.instrument AND s.low < b.high AND b.low < s.high
    WHERE b.is_buy AND NOT s.is_buy
    GROUP BY ALL
), days AS (
    SELECT account, instrument, day, sum(fee) AS fees,
        sum(sum(if(is_buy, traded, 0))) OVER so_far AS bought, sum(sum(if(is_buy, 0, traded))) OVER so_far AS sold
    FROM lots
    GROUP BY account, instrument, day
    WINDOW so_far AS (PARTITION BY account, instrument ORDER BY day)
), held AS (
    SELECT d.account, d.instrument, d.day, sum(price * (high - greatest(low, least(bought, sold)))) AS cost
    FROM days d
    JOIN lots l ON l.account = d.account AND l.instrument = d.instrument AND l.day <= d.day
        AND high > least(bought, sold)
    GROUP BY ALL
)
SELECT account, instrument, day, coalesce(pnl, 0)::DOUBLE AS realized_pnl, coalesce(fees, 0)::DOUBLE AS fees,
    (bought - sold)::DECIMAL(28, 6) AS position, cost / abs(bought - sold) AS entry_price
FROM days
LEFT JOIN profits USING (account, instrument, day)
LEFT JOIN held USING (account, instrument, day)
