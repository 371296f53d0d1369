-- Every two image runs on the clean images that both scored, with the 95% margin of error of their gap.
WITH s AS (
    SELECT DISTINCT ON (score_id) * FROM model_scores
    WHERE condition = 'clean' AND image_id IS NOT NULL AND label IS NOT NULL AND scores IS NOT NULL ORDER BY score_id
), last AS (
    SELECT DISTINCT ON (run_id, image_id) run_id, image_id, coalesce(label = list_position(scores, list_max(scores)) - 1, false) AS hit
    FROM s ORDER BY run_id, image_id, scored_at DESC, score_id DESC
), pairs AS (
    SELECT a.run_id AS run_a, b.run_id AS run_b, count(*) AS images,
           count(*) FILTER (a.hit AND NOT b.hit) AS only_a, count(*) FILTER (b.hit AND NOT a.hit) AS only_b
    FROM last a JOIN last b ON a.image_id = b.image_id AND a.run_id < b.run_id
    GROUP BY ALL
), judged AS (
    SELECT *, (only_b - only_a) / images AS difference,
           1.96 * sqrt(only_a + only_b - (only_b - only_a) * (only_b - only_a) / images) / images AS margin
    FROM pairs
)
SELECT run_a, run_b, ra.model AS model_a, rb.model AS model_b, images, only_a, only_b, difference, margin,
       CASE WHEN difference > margin THEN run_b WHEN -difference > margin THEN run_a END AS winner
FROM judged LEFT JOIN training_runs ra ON ra.run_id = run_a LEFT JOIN training_runs rb ON rb.run_id = run_b
