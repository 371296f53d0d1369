-- Accuracy per run, condition and noise level.
WITH s AS (
    SELECT DISTINCT ON (score_id) * FROM model_scores ORDER BY score_id
), scored AS (
    SELECT *, CAST(list_position(scores, list_max(scores)) - 1 AS INTEGER) AS prediction
    FROM s WHERE label IS NOT NULL AND scores IS NOT NULL
)
SELECT run_id, condition, noise_level, count(*) AS rows, sum(CAST(label = prediction AS BIGINT)) AS correct,
       sum(CAST(label = prediction AS BIGINT)) / count(*) AS accuracy
FROM scored GROUP BY run_id, condition, noise_level
