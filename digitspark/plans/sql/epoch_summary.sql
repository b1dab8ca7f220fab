-- Per run and epoch: workers, batches, samples, accuracy, speed and wall-clock span.
WITH log AS (SELECT DISTINCT * FROM progress_log)
SELECT run_id, epoch, count(DISTINCT worker) AS workers, count(*) AS batches, sum(n) AS samples,
       sum(n_correct) / nullif(sum(CASE WHEN n_correct IS NOT NULL THEN n END), 0) AS accuracy,
       sum(CASE WHEN elapsed_s IS NOT NULL THEN n END) / nullif(sum(elapsed_s), 0) AS speed,
       min(event_time) AS first_event, max(event_time) AS last_event,
       (epoch_us(max(event_time)) - epoch_us(min(event_time))) / 1e6 AS wall_seconds
FROM log GROUP BY run_id, epoch
