-- Share of tokens per split outside the vocabulary of the training split.
WITH r AS (
    SELECT doc_id, regexp_extract_all(lower(text), '[\p{L}\p{N}_]+|[^\p{L}\p{N}_ \t\n\r\f]') AS tokens,
           row_number() OVER (ORDER BY doc_id) - 1 AS i, count(*) OVER () AS n
    FROM corpus WHERE text IS NOT NULL AND label IS NOT NULL
), t AS (
    SELECT doc_id, tokens,
           CASE WHEN i < floor(CAST(0.7 AS DOUBLE) * n) THEN 'train'
                WHEN i < floor(CAST(0.7 AS DOUBLE) * n) + floor(CAST(0.15 AS DOUBLE) * n) THEN 'val'
                ELSE 'test' END AS split
    FROM r
), e AS (
    SELECT split, doc_id, unnest(tokens) AS token, unnest(range(len(tokens))) AS pos FROM t
), st AS (
    SELECT token, count(*) AS occurrences, min((doc_id, pos)) AS first_seen FROM e WHERE split = 'train' GROUP BY token
), vocab AS (
    SELECT token FROM st ORDER BY occurrences DESC, first_seen LIMIT 4998
), c AS (
    SELECT e.split, count(*) AS tokens, count(*) FILTER (v.token IS NULL) AS unknown_tokens
    FROM e LEFT JOIN vocab v ON e.token = v.token GROUP BY e.split
)
SELECT s.split, coalesce(c.tokens, 0) AS tokens, coalesce(c.unknown_tokens, 0) AS unknown_tokens,
       CASE WHEN c.tokens > 0 THEN c.unknown_tokens / c.tokens END AS unknown_share
FROM (SELECT DISTINCT split FROM t) s LEFT JOIN c ON s.split = c.split
