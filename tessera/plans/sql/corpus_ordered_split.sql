-- Contiguous 70/15/15 split in doc_id order.
WITH r AS (SELECT doc_id, row_number() OVER (ORDER BY doc_id) - 1 AS row_index, count(*) OVER () AS n FROM corpus)
SELECT doc_id, row_index,
       CASE WHEN row_index < floor(CAST(0.7 AS DOUBLE) * n) THEN 'train'
            WHEN row_index < floor(CAST(0.7 AS DOUBLE) * n) + floor(CAST(0.15 AS DOUBLE) * n) THEN 'val'
            ELSE 'test' END AS split
FROM r
