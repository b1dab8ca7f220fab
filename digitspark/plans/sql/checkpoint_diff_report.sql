-- Per run, epoch and layer, how the workers' copies of a model differ.
WITH copies AS (
  SELECT * FROM worker_params
  UNION ALL SELECT * FROM param_checkpoints p ANTI JOIN worker_params w USING (run_id, epoch, rank, layer, out_idx, in_idx)
), ranks AS (
  SELECT run_id, epoch, count(DISTINCT rank) AS n_ranks FROM copies GROUP BY 1, 2 HAVING count(DISTINCT rank) > 1
), each AS (
  SELECT run_id, epoch, layer, out_idx, in_idx, count(*) AS present, min(value) AS low, max(value) AS high,
         bool_and(isfinite(value)) AS finite
  FROM copies GROUP BY ALL
)
SELECT run_id, epoch, layer, CAST(n_ranks AS INTEGER) AS n_ranks, count(*) AS n_params, count(*) FILTER (present < n_ranks) AS n_missing,
       count(*) FILTER (low <> high) AS n_changed, max(high - low) FILTER (low <> high AND finite) AS max_diff,
       avg(high - low) FILTER (low <> high AND finite) AS mean_diff
FROM each JOIN ranks USING (run_id, epoch) GROUP BY run_id, epoch, layer, n_ranks
