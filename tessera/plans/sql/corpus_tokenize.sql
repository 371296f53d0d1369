-- Lower-cased word and punctuation tokens of every text.
WITH t AS (
    SELECT doc_id, label, text,
           regexp_extract_all(lower(text), '[\p{L}\p{N}_]+|[^\p{L}\p{N}_ \t\n\r\f]') AS tokens
    FROM corpus
)
SELECT doc_id, tokens FROM t
