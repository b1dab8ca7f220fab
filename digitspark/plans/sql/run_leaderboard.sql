-- The ten runs with the best training accuracy in their last logged epoch.
WITH log AS (SELECT DISTINCT * FROM progress_log),
e AS (
  SELECT run_id, epoch, sum(n_correct) / nullif(sum(CASE WHEN n_correct IS NOT NULL THEN n END), 0) AS accuracy
  FROM log GROUP BY 1, 2
), l AS (SELECT run_id, max(epoch) AS last_epoch FROM log GROUP BY 1),
s AS (SELECT l.run_id, l.last_epoch, e.accuracy FROM l JOIN e ON e.run_id = l.run_id AND e.epoch = l.last_epoch
      WHERE e.accuracy IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY accuracy DESC, s.run_id) AS INTEGER) AS rank, s.run_id, r.owner, last_epoch, accuracy
FROM s LEFT JOIN train_runs r USING (run_id)
ORDER BY accuracy DESC, s.run_id LIMIT 10
