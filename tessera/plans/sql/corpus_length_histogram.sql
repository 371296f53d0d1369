-- Tokens per text in twenty equal-width bins, counted by edge comparisons.
WITH t AS (
    SELECT doc_id, label, text,
           regexp_extract_all(lower(text), '[\p{L}\p{N}_]+|[^\p{L}\p{N}_ \t\n\r\f]') AS tokens
    FROM corpus
), l AS (SELECT CAST(len(tokens) AS DOUBLE) AS x FROM t WHERE text IS NOT NULL),
r AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM l),
b AS (SELECT CAST(i AS INTEGER) AS bin, lo + i * ((hi - lo) / 20) AS lower, lo + (i + 1) * ((hi - lo) / 20) AS upper, hi
      FROM r, range(20) g(i))
SELECT b.bin, b.lower, b.upper,
       (SELECT count(*) FROM l WHERE l.x >= b.lower AND (l.x < b.upper OR (b.bin = 19 AND l.x <= b.hi))) AS texts
FROM b
