-- Mean class probabilities of all runs that scored a clean image, and the runs that agree with the result.
WITH s AS (
    SELECT DISTINCT ON (score_id) * FROM model_scores
    WHERE condition = 'clean' AND image_id IS NOT NULL AND len(scores) = 10 AND list_count(scores) = 10 ORDER BY score_id
), last AS (
    SELECT DISTINCT ON (run_id, image_id) run_id, image_id, scores, list_position(scores, list_max(scores)) - 1 AS own
    FROM s ORDER BY run_id, image_id, scored_at DESC, score_id DESC
), shifted AS (
    SELECT *, list_transform(scores, lambda x: exp(x - list_max(scores))) AS e FROM last
), probs AS (
    SELECT run_id, image_id, unnest(range(10)) AS class, unnest(e) / list_sum(e) AS p FROM shifted
), means AS (
    SELECT image_id, class, sum(p ORDER BY run_id) / count(*) AS mean, count(*) AS runs FROM probs GROUP BY ALL
), best AS (
    SELECT DISTINCT ON (image_id) * FROM means ORDER BY image_id, mean DESC, class
)
SELECT b.image_id, any_value(i.label) AS label, any_value(b.runs) AS runs, any_value(b.class)::INT AS prediction,
       any_value(b.mean) AS confidence, count(*) FILTER (l.own = b.class) AS agreeing
FROM best b JOIN last l ON l.image_id = b.image_id LEFT JOIN images i ON i.image_id = b.image_id
GROUP BY b.image_id
