-- The corpus repeated 100 times in doc_id order with dense new ids.
WITH r AS (SELECT doc_id, text, label, row_number() OVER (ORDER BY doc_id) - 1 AS rank, count(*) OVER () AS n FROM corpus)
SELECT c * n + rank AS new_id, CAST(c AS INTEGER) AS copy, doc_id, text, label FROM r, range(100) g(c)
