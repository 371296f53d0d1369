-- Accuracy and weighted F1 per run for clean data and both noise kinds at level 0.2.
WITH s AS (
    SELECT DISTINCT ON (score_id) * FROM model_scores ORDER BY score_id
), scored AS (
    SELECT *, CAST(list_position(scores, list_max(scores)) - 1 AS INTEGER) AS prediction
    FROM s WHERE label IS NOT NULL AND scores IS NOT NULL
), conf AS (
    SELECT run_id, condition, noise_level, label, prediction, count(*) AS records
    FROM scored GROUP BY ALL
), sides AS (
    SELECT run_id, condition, noise_level, label AS cls, records AS support, 0 AS predicted,
           CASE WHEN label = prediction THEN records ELSE 0 END AS tp FROM conf
    UNION ALL
    SELECT run_id, condition, noise_level, prediction, 0, records, 0 FROM conf
), per AS (
    SELECT run_id, condition, noise_level, cls, sum(tp) AS tp, sum(predicted) AS predicted, sum(support) AS support
    FROM sides GROUP BY ALL
), pr AS (
    SELECT *, CASE WHEN predicted = 0 THEN 0.0 ELSE tp / predicted END AS precision,
              CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall
    FROM per
), f AS (
    SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
    FROM pr
), cond AS (
    SELECT * FROM f WHERE condition = 'clean' OR (condition IN ('semantic', 'syntactic') AND noise_level = 0.2)
), ce AS (
    SELECT run_id, condition, sum(support) AS rows, sum(tp) / sum(support) AS accuracy,
           sum(support * f1) / sum(support) AS weighted_f1
    FROM (
        SELECT run_id, condition, cls, sum(tp) AS tp, sum(support) AS support,
               CASE WHEN sum(tp) = 0 THEN 0.0
                    ELSE 2 * (sum(tp) / sum(predicted)) * (sum(tp) / sum(support))
                         / ((sum(tp) / sum(predicted)) + (sum(tp) / sum(support))) END AS f1
        FROM cond GROUP BY run_id, condition, cls
    ) GROUP BY run_id, condition
)
SELECT run_id, condition, rows, accuracy, weighted_f1 FROM ce
