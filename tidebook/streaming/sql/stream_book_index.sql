-- For each book and event-time hour: the size and seq of its first sample, and the seq of its last message.
WITH firsts AS (
    SELECT venue, symbol, date_trunc('hour', ts) AS hour, seq AS first_seq, count(*) AS levels
    FROM sampled_books
    GROUP BY venue, symbol, hour, seq
    QUALIFY seq = min(seq) OVER (PARTITION BY venue, symbol, hour)
), lasts AS (
    SELECT venue, symbol, date_trunc('hour', ts) AS hour, max(seq) AS last_seq FROM normalize_l2_feeds GROUP BY ALL
)
SELECT venue, symbol, hour, levels, first_seq, last_seq FROM firsts JOIN lasts USING (venue, symbol, hour)
