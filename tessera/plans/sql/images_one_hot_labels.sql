-- Ten-wide one-hot label vectors.
SELECT image_id, label, list_transform(range(10), lambda j: CAST(CASE WHEN j = label THEN 1.0 ELSE 0.0 END AS FLOAT)) AS label_onehot
FROM images
