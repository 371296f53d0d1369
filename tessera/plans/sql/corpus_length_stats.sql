-- Texts and tokens per text: mean, max, min.
WITH t AS (
    SELECT doc_id, label, text,
           regexp_extract_all(lower(text), '[\p{L}\p{N}_]+|[^\p{L}\p{N}_ \t\n\r\f]') AS tokens
    FROM corpus
)
SELECT count(*) AS texts, avg(len(tokens)) AS mean_tokens, CAST(max(len(tokens)) AS INTEGER) AS max_tokens,
       CAST(min(len(tokens)) AS INTEGER) AS min_tokens
FROM t WHERE text IS NOT NULL
