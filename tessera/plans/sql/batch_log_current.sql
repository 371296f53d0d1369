-- Batch log without resent copies and without attempts superseded by a restart.
WITH once AS (
    SELECT DISTINCT ON (log_id) * FROM batch_log ORDER BY log_id
), cur AS (
    SELECT o.* FROM once o
    JOIN (SELECT run_id, epoch, max(attempt) AS attempt FROM once GROUP BY run_id, epoch) m
      ON o.run_id = m.run_id AND o.epoch = m.epoch AND o.attempt = m.attempt
), em AS (
    SELECT run_id, epoch, split, count(*) AS batches, sum(batch_rows) AS rows,
           sum(correct) / sum(batch_rows) AS accuracy, avg(loss) AS loss_batch_mean,
           sum(loss * batch_rows) / sum(CASE WHEN loss IS NOT NULL THEN batch_rows END) AS loss_row_mean
    FROM cur GROUP BY run_id, epoch, split
), fm AS (
    SELECT e.run_id, r.model, r.backend, r.task, r.epochs, max(e.epoch) AS last_epoch,
           arg_max(e.accuracy, e.epoch) AS final_accuracy
    FROM em e JOIN training_runs r ON e.run_id = r.run_id
    WHERE e.split = CASE WHEN r.task = 'image' THEN 'test' ELSE 'val' END
    GROUP BY ALL
), cells AS (
    SELECT model, backend, avg(final_accuracy) AS cell, count(*) AS runs FROM fm WHERE task = 'image' GROUP BY ALL
)
SELECT log_id, run_id, worker, attempt, epoch, split, batch_index, batch_rows, loss, correct, logged_at FROM cur
