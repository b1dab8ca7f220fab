-- Movement of each layer's rank-0 parameters between consecutive usable checkpoints.
WITH f AS (
  SELECT run_id, epoch, arg_max(committed, (written_at, file_id)) AS committed,
         arg_max(n_params, (written_at, file_id)) AS n_params
  FROM checkpoint_files WHERE rank = 0 GROUP BY 1, 2
), p AS (
  SELECT run_id, epoch, count(*) AS present, count(CASE WHEN isnan(value) OR isinf(value) THEN 1 END) AS bad
  FROM param_checkpoints WHERE rank = 0 GROUP BY 1, 2
), u AS (
  SELECT f.run_id, f.epoch FROM f JOIN p USING (run_id, epoch)
  WHERE coalesce(f.committed, false) AND p.present = f.n_params AND p.bad = 0
), pairs AS (
  SELECT run_id, lag(epoch) OVER (PARTITION BY run_id ORDER BY epoch) AS from_epoch, epoch AS to_epoch FROM u
), v AS (SELECT * FROM param_checkpoints WHERE rank = 0)
SELECT pr.run_id, pr.from_epoch, pr.to_epoch, a.layer, sqrt(sum((b.value - a.value) * (b.value - a.value))) AS drift,
       sqrt(sum(a.value * a.value)) AS base,
       CASE WHEN sqrt(sum(a.value * a.value)) = 0 THEN NULL
            ELSE sqrt(sum((b.value - a.value) * (b.value - a.value))) / sqrt(sum(a.value * a.value)) END AS relative
FROM pairs pr
JOIN v a ON a.run_id = pr.run_id AND a.epoch = pr.from_epoch
JOIN v b ON b.run_id = pr.run_id AND b.epoch = pr.to_epoch AND b.layer = a.layer AND b.out_idx = a.out_idx AND b.in_idx = a.in_idx
WHERE pr.from_epoch IS NOT NULL
GROUP BY pr.run_id, pr.from_epoch, pr.to_epoch, a.layer
