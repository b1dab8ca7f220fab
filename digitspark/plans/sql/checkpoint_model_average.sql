-- Equal-weight average of the complete, committed, finite rank copies of multi-rank checkpoints.
WITH f AS (
  SELECT run_id, epoch, rank, arg_max(committed, (written_at, file_id)) AS committed,
         arg_max(n_params, (written_at, file_id)) AS n_params
  FROM checkpoint_files GROUP BY 1, 2, 3
), p AS (
  SELECT run_id, epoch, rank, count(*) AS present, count(CASE WHEN isnan(value) OR isinf(value) THEN 1 END) AS bad
  FROM param_checkpoints GROUP BY 1, 2, 3
), multi AS (SELECT run_id, epoch FROM p GROUP BY 1, 2 HAVING count(*) > 1),
ok AS (
  SELECT p.run_id, p.epoch, p.rank FROM p JOIN f USING (run_id, epoch, rank) JOIN multi USING (run_id, epoch)
  WHERE coalesce(f.committed, false) AND p.present = f.n_params AND p.bad = 0
)
SELECT c.run_id, c.epoch, c.layer, c.out_idx, c.in_idx, avg(c.value) AS value, CAST(count(*) AS INTEGER) AS n_ranks
FROM param_checkpoints c JOIN ok USING (run_id, epoch, rank)
GROUP BY 1, 2, 3, 4, 5
