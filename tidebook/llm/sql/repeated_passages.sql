WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
),
placed AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split
),
windows AS (
    SELECT doc_id, place, list(word) OVER twenty AS words
    FROM placed
    WINDOW twenty AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
),
later AS (
    SELECT doc_id, place FROM windows WHERE len(words) = 20
    QUALIFY row_number() OVER (PARTITION BY array_to_string(words, ' ') ORDER BY doc_id, place) > 1
),
removed AS (
    SELECT DISTINCT doc_id, place + unnest(range(20)) AS place FROM later
),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM placed ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
