-- Per-minute counts per run over the distinct records (one micro-batch, so nothing is late).
WITH log AS (SELECT DISTINCT * FROM progress_log)
SELECT run_id, to_timestamp(floor(epoch_us(event_time) / 60000000) * 60) AS window_start,
       count(*) AS batches, sum(n) AS samples, sum(n_correct) AS n_correct
FROM log GROUP BY 1, 2
