-- Per-class precision, recall, F1 and support plus accuracy, macro and weighted rows.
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
), t AS (
    SELECT run_id, condition, noise_level, sum(support) AS n, sum(tp) AS tp,
           avg(precision) AS mp, avg(recall) AS mr, avg(f1) AS mf,
           sum(support * precision) AS wp, sum(support * recall) AS wr, sum(support * f1) AS wf
    FROM f GROUP BY ALL
)
SELECT run_id, condition, noise_level, CAST(cls AS VARCHAR) AS entry, precision, recall, f1, CAST(support AS BIGINT) AS support FROM f
UNION ALL SELECT run_id, condition, noise_level, 'accuracy', NULL, NULL, tp / n, n FROM t
UNION ALL SELECT run_id, condition, noise_level, 'macro avg', mp, mr, mf, n FROM t
UNION ALL SELECT run_id, condition, noise_level, 'weighted avg', wp / n, wr / n, wf / n, n FROM t
