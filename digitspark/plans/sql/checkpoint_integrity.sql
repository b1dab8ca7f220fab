-- Status of every saved checkpoint copy.
WITH f AS (
  SELECT run_id, epoch, rank, arg_max(committed, (written_at, file_id)) AS committed,
         arg_max(n_params, (written_at, file_id)) AS n_params
  FROM checkpoint_files GROUP BY 1, 2, 3
), p AS (
  SELECT run_id, epoch, rank, count(*) AS present, count(CASE WHEN isnan(value) OR isinf(value) THEN 1 END) AS bad
  FROM param_checkpoints GROUP BY 1, 2, 3
)
SELECT coalesce(f.run_id, p.run_id) AS run_id, coalesce(f.epoch, p.epoch) AS epoch, coalesce(f.rank, p.rank) AS rank,
       f.run_id IS NOT NULL AS file_present, f.committed, f.n_params AS expected, coalesce(p.present, 0) AS present,
       coalesce(p.bad, 0) AS n_nonfinite,
       CASE WHEN f.run_id IS NULL THEN 'no_file'
            WHEN NOT coalesce(f.committed, false) THEN 'not_committed'
            WHEN coalesce(p.present, 0) <> f.n_params THEN 'incomplete'
            WHEN coalesce(p.bad, 0) > 0 THEN 'non_finite' ELSE 'ok' END AS status
FROM f FULL OUTER JOIN p ON f.run_id = p.run_id AND f.epoch = p.epoch AND f.rank = p.rank
