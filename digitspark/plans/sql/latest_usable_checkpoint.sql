-- Per run: latest epoch whose rank-0 checkpoint is committed, complete and finite.
WITH f AS (
  SELECT run_id, epoch, arg_max(committed, (written_at, file_id)) AS committed,
         arg_max(n_params, (written_at, file_id)) AS n_params, max(written_at) AS written_at
  FROM checkpoint_files WHERE rank = 0 GROUP BY 1, 2
), p AS (
  SELECT run_id, epoch, count(*) AS present, count(CASE WHEN isnan(value) OR isinf(value) THEN 1 END) AS bad
  FROM param_checkpoints WHERE rank = 0 GROUP BY 1, 2
), u AS (
  SELECT coalesce(f.run_id, p.run_id) AS run_id, coalesce(f.epoch, p.epoch) AS epoch, f.n_params, f.written_at,
         coalesce(f.committed, false) AND coalesce(p.present, 0) = f.n_params AND coalesce(p.bad, 0) = 0 AS usable
  FROM f FULL OUTER JOIN p ON f.run_id = p.run_id AND f.epoch = p.epoch
)
SELECT run_id, max(epoch) FILTER (WHERE usable) AS epoch,
       arg_max(n_params, epoch) FILTER (WHERE usable) AS n_params,
       arg_max(written_at, epoch) FILTER (WHERE usable) AS written_at,
       count(*) FILTER (WHERE usable) AS n_usable, count(*) FILTER (WHERE NOT usable) AS n_unusable
FROM u GROUP BY run_id HAVING count(*) FILTER (WHERE usable) > 0
