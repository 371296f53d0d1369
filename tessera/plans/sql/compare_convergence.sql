-- Accuracy and training time of image models by epoch, per model and backend.
WITH once AS (
    SELECT DISTINCT ON (log_id) * FROM batch_log ORDER BY log_id
), cur AS (
    SELECT o.* FROM once o
    JOIN (SELECT run_id, epoch, max(attempt) AS attempt FROM once GROUP BY run_id, epoch) m
      ON o.run_id = m.run_id AND o.epoch = m.epoch AND o.attempt = m.attempt
), per AS (
    SELECT run_id, epoch,
           sum(correct) FILTER (split = 'train') / sum(batch_rows) FILTER (split = 'train') AS train,
           sum(correct) FILTER (split = 'test') / sum(batch_rows) FILTER (split = 'test') AS test,
           epoch_us(max(logged_at)) - epoch_us(min(logged_at)) AS micros
    FROM cur GROUP BY run_id, epoch
), timed AS (
    SELECT *, sum(micros) OVER (PARTITION BY run_id ORDER BY epoch) / 1e6 AS seconds FROM per
)
SELECT r.model, r.backend, t.epoch, count(*) AS runs, avg(t.train) AS train_accuracy, avg(t.test) AS test_accuracy,
       avg(t.seconds) AS train_seconds
FROM timed t JOIN training_runs r ON t.run_id = r.run_id
WHERE r.task = 'image' AND t.test IS NOT NULL
GROUP BY ALL
