-- Mean cross-entropy of raw scores against true labels.
WITH s AS (
    SELECT DISTINCT ON (score_id) * FROM model_scores ORDER BY score_id
), scored AS (
    SELECT *, CAST(list_position(scores, list_max(scores)) - 1 AS INTEGER) AS prediction
    FROM s WHERE label IS NOT NULL AND scores IS NOT NULL
)
SELECT run_id, condition, noise_level, count(*) AS rows,
       avg(list_max(scores) + ln(list_sum(list_transform(scores, lambda x: exp(x - list_max(scores))))) - scores[label + 1]) AS cross_entropy
FROM scored WHERE label >= 0 AND label < len(scores)
GROUP BY run_id, condition, noise_level
