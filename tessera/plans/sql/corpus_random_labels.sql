-- Seeded binary label from the md5 draw of '42:<doc_id>:0:label'.
SELECT doc_id, CAST(('0x' || substr(md5('42:' || CAST(doc_id AS VARCHAR) || ':0:label'), 1, 8))::BIGINT % 2 AS INTEGER) AS random_label
FROM corpus
