-- Best-epoch and last-epoch evaluation accuracy per run.
WITH once AS (
    SELECT DISTINCT ON (log_id) * FROM batch_log ORDER BY log_id
), cur AS (
    SELECT o.* FROM once o
    JOIN (SELECT run_id, epoch, max(attempt) AS attempt FROM once GROUP BY run_id, epoch) m
      ON o.run_id = m.run_id AND o.epoch = m.epoch AND o.attempt = m.attempt
), em AS (
    SELECT run_id, epoch, split, sum(correct) / sum(batch_rows) AS accuracy
    FROM cur GROUP BY run_id, epoch, split
), ev AS (
    SELECT e.*, r.model, r.backend, r.task
    FROM em e JOIN training_runs r ON e.run_id = r.run_id
    WHERE e.split = CASE WHEN r.task = 'image' THEN 'test' ELSE 'val' END
), best AS (
    SELECT run_id, max(accuracy) AS best_accuracy, max(epoch) AS last_epoch, arg_max(accuracy, epoch) AS final_accuracy
    FROM ev GROUP BY run_id
)
SELECT ev.run_id, ev.model, ev.backend, ev.task,
       min(ev.epoch) FILTER (WHERE ev.accuracy = b.best_accuracy) AS best_epoch,
       b.best_accuracy, b.last_epoch, b.final_accuracy, b.best_accuracy - b.final_accuracy AS gap
FROM ev JOIN best b ON ev.run_id = b.run_id
GROUP BY ev.run_id, ev.model, ev.backend, ev.task, b.best_accuracy, b.last_epoch, b.final_accuracy
