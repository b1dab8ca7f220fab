-- Per-run totals over the distinct progress records.
WITH log AS (SELECT DISTINCT * FROM progress_log)
SELECT run_id, count(*) AS batches, sum(n) AS samples,
       sum(n_correct) / nullif(sum(CASE WHEN n_correct IS NOT NULL THEN n END), 0) AS accuracy,
       max(epoch) AS last_epoch, max(event_time) AS last_event
FROM log GROUP BY run_id
