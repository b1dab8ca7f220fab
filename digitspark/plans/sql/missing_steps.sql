-- Gaps in each worker's step sequence within an epoch.
WITH s AS (SELECT DISTINCT run_id, epoch, worker, step FROM progress_log),
g AS (SELECT run_id, epoch, worker, max(step) AS max_step, count(*) AS present FROM s GROUP BY 1, 2, 3),
e AS (SELECT run_id, epoch, worker, max_step, unnest(range(0, max_step + 1)) AS step FROM g WHERE present < max_step + 1)
SELECT e.run_id, e.epoch, e.worker, any_value(e.max_step) AS max_step, count(*) AS n_missing, list_sort(list(e.step)) AS missing
FROM e ANTI JOIN s USING (run_id, epoch, worker, step)
GROUP BY e.run_id, e.epoch, e.worker
