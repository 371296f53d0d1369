-- Reliability bins of the top softmax probability per run, condition and noise level.
WITH once AS (
    SELECT DISTINCT ON (score_id) * FROM model_scores ORDER BY score_id
), usable AS (
    SELECT run_id, condition, noise_level, label, scores,
           list_position(scores, list_max(scores)) - 1 AS prediction,
           1.0 / list_sum(list_transform(scores, lambda x: exp(x - list_max(scores)))) AS confidence
    FROM once WHERE label IS NOT NULL AND scores IS NOT NULL AND len(scores) > 0
)
SELECT run_id, condition, noise_level, CAST(least(floor(confidence * 10), 9) AS INTEGER) AS bin,
       count(*) AS records, avg(confidence) AS mean_confidence,
       avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) AS accuracy
FROM usable GROUP BY ALL
