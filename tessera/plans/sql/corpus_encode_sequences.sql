-- First 50 tokens mapped to vocabulary ids (unknown 1), right-padded with 0.
WITH t AS (
    SELECT doc_id, label, text,
           regexp_extract_all(lower(text), '[\p{L}\p{N}_]+|[^\p{L}\p{N}_ \t\n\r\f]') AS tokens
    FROM corpus
), e AS (
    SELECT doc_id, unnest(tokens) AS token, unnest(range(len(tokens))) AS pos FROM t WHERE text IS NOT NULL
), per_doc AS (
    SELECT token, doc_id, count(*) AS n, min(pos) AS first_pos FROM e GROUP BY token, doc_id
), st AS (
    SELECT token, sum(n) AS occurrences, count(*) AS documents, min(doc_id) AS first_doc,
           arg_min(first_pos, doc_id) AS first_pos
    FROM per_doc GROUP BY token
), vocab AS (
    SELECT '<PAD>' AS token, 0 AS token_id, CAST(NULL AS BIGINT) AS freq
    UNION ALL SELECT '<UNK>', 1, NULL
    UNION ALL SELECT token, CAST(row_number() OVER (ORDER BY occurrences DESC, first_doc, first_pos) + 1 AS INTEGER), occurrences
    FROM (SELECT * FROM st ORDER BY occurrences DESC, first_doc, first_pos LIMIT 4998)
), first AS (
    SELECT doc_id, unnest(tokens[1:50]) AS token, unnest(range(len(tokens[1:50]))) AS pos FROM t WHERE text IS NOT NULL
), ids AS (
    SELECT f.doc_id, list(CAST(coalesce(v.token_id, 1) AS INTEGER) ORDER BY f.pos) AS ids
    FROM first f LEFT JOIN vocab v ON f.token = v.token GROUP BY f.doc_id
)
SELECT t.doc_id,
       list_concat(coalesce(i.ids, []), list_transform(range(50 - len(coalesce(i.ids, []))), lambda x: CAST(0 AS INTEGER))) AS ids,
       t.label
FROM t LEFT JOIN ids i ON t.doc_id = i.doc_id WHERE t.text IS NOT NULL
