-- Texts that noise breaks or repairs, compared with the last clean record of the same run and text.
WITH s AS (
    SELECT DISTINCT ON (score_id) * FROM model_scores ORDER BY score_id
), scored AS (
    SELECT *, label = list_position(scores, list_max(scores)) - 1 AS hit
    FROM s WHERE label IS NOT NULL AND scores IS NOT NULL AND doc_id IS NOT NULL
), clean AS (
    SELECT DISTINCT ON (run_id, doc_id) run_id, doc_id, hit FROM scored WHERE condition = 'clean'
    ORDER BY run_id, doc_id, scored_at DESC, score_id DESC
)
SELECT n.run_id, n.condition AS noise_type, n.noise_level, count(*) AS pairs, count(*) FILTER (c.hit) AS clean_right,
       count(*) FILTER (c.hit AND NOT n.hit) AS broken, count(*) FILTER (NOT c.hit AND n.hit) AS repaired
FROM scored n JOIN clean c ON n.run_id = c.run_id AND n.doc_id = c.doc_id
WHERE n.condition IN ('semantic', 'syntactic')
GROUP BY ALL
