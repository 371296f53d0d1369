-- Index of the largest score (lowest on ties) and that score, per scoring record.
WITH s AS (SELECT DISTINCT ON (score_id) * FROM model_scores ORDER BY score_id)
SELECT score_id, run_id,
       CAST(CASE WHEN len(scores) > 0 THEN list_position(scores, list_max(scores)) - 1 END AS INTEGER) AS prediction,
       list_max(scores) AS max_score
FROM s
