-- Checkpoint file records matched with stored parameters and the file name the run's options imply.
WITH toks AS (
  SELECT run_id, hidden,
    flatten(list_transform(list_filter(string_split_regex(trim(argv), ' +'), lambda t: t <> ''),
      lambda t: CASE WHEN starts_with(t, '--') AND contains(t, '=')
                THEN [split_part(t, '=', 1), t[strpos(t, '=') + 1:]] ELSE [t] END)) AS tk
  FROM train_runs
), occ AS (
  SELECT run_id, hidden, tk,
    list_filter(generate_series(1, len(tk)), lambda i: starts_with(tk[i], '--')) AS idx
  FROM toks
), pairs AS (
  SELECT run_id, hidden,
    list_transform(idx, lambda i: {
      'name': tk[i],
      'opt': CASE WHEN list_contains(['data_url','model_prefix','lr','num_epochs','disp_batches','batch_size','kv_store','num_gpus','num_classes','num_examples'], tk[i][3:]) THEN tk[i][3:]
                  WHEN len(tk[i]) > 2 AND len(list_filter(['data_url','model_prefix','lr','num_epochs','disp_batches','batch_size','kv_store','num_gpus','num_classes','num_examples'], lambda k: starts_with(k, tk[i][3:]))) = 1
                  THEN list_filter(['data_url','model_prefix','lr','num_epochs','disp_batches','batch_size','kv_store','num_gpus','num_classes','num_examples'], lambda k: starts_with(k, tk[i][3:]))[1] END,
      'value': CASE WHEN i + 1 <= len(tk) THEN tk[i + 1] END}) AS p
  FROM occ
), opt AS (
  SELECT run_id, hidden, p,
    list_reverse(list_filter(p, lambda x: x.opt = 'data_url'))[1].value AS data_url,
    list_reverse(list_filter(p, lambda x: x.opt = 'model_prefix'))[1].value AS model_prefix,
    list_reverse(list_filter(p, lambda x: x.opt = 'lr')) AS o_lr,
    list_reverse(list_filter(p, lambda x: x.opt = 'num_epochs')) AS o_ne,
    list_reverse(list_filter(p, lambda x: x.opt = 'disp_batches')) AS o_db,
    list_reverse(list_filter(p, lambda x: x.opt = 'batch_size')) AS o_bs,
    list_reverse(list_filter(p, lambda x: x.opt = 'kv_store')) AS o_kv,
    list_reverse(list_filter(p, lambda x: x.opt = 'num_gpus')) AS o_ng,
    list_reverse(list_filter(p, lambda x: x.opt = 'num_classes')) AS o_nc,
    list_reverse(list_filter(p, lambda x: x.opt = 'num_examples')) AS o_nx
  FROM pairs
), run_opts AS (
  SELECT run_id, data_url, ends_with(data_url, '/') AS data_url_ok,
    CASE WHEN ends_with(data_url, '/') THEN data_url ELSE data_url || '/' END AS image_set, model_prefix,
    CASE WHEN len(o_lr) > 0 THEN TRY_CAST(o_lr[1].value AS DOUBLE) ELSE 0.05 END AS lr,
    CASE WHEN len(o_ne) > 0 THEN TRY_CAST(o_ne[1].value AS INTEGER) ELSE 20 END AS num_epochs,
    CASE WHEN len(o_db) > 0 THEN TRY_CAST(o_db[1].value AS INTEGER) ELSE 20 END AS disp_batches,
    CASE WHEN len(o_bs) > 0 THEN TRY_CAST(o_bs[1].value AS INTEGER) ELSE 32 END AS batch_size,
    CASE WHEN len(o_kv) > 0 THEN o_kv[1].value ELSE 'device' END AS kv_store,
    CASE WHEN len(o_ng) > 0 THEN TRY_CAST(o_ng[1].value AS INTEGER) ELSE 0 END AS num_gpus,
    CASE WHEN len(o_nc) > 0 THEN TRY_CAST(o_nc[1].value AS INTEGER) ELSE 10 END AS num_classes,
    CASE WHEN len(o_nx) > 0 THEN TRY_CAST(o_nx[1].value AS INTEGER) ELSE 60000 END AS num_examples,
    coalesce(hidden, [128, 64]) AS hidden,
    list_transform(list_filter(p, lambda x: x.opt IS NULL), lambda x: x.name) AS ignored
  FROM opt
),
f AS (SELECT run_id, epoch, rank, arg_max(path, (written_at, file_id)) AS path FROM checkpoint_files GROUP BY 1, 2, 3),
p AS (SELECT DISTINCT run_id, epoch, rank FROM param_checkpoints),
k AS (
  SELECT coalesce(f.run_id, p.run_id) AS run_id, coalesce(f.epoch, p.epoch) AS epoch, coalesce(f.rank, p.rank) AS rank,
         CASE WHEN f.run_id IS NOT NULL AND p.run_id IS NOT NULL THEN 'both' WHEN f.run_id IS NOT NULL THEN 'file_only' ELSE 'params_only' END AS side,
         f.path
  FROM f FULL OUTER JOIN p ON f.run_id = p.run_id AND f.epoch = p.epoch AND f.rank = p.rank
), e AS (
  SELECT k.*, o.model_prefix || CASE WHEN k.rank > 0 THEN '-' || k.rank ELSE '' END || '-' || lpad(CAST(k.epoch AS VARCHAR), 4, '0') || '.params' AS expected_path
  FROM k LEFT JOIN run_opts o USING (run_id)
)
SELECT run_id, epoch, rank, side, path, expected_path, path = expected_path AS path_ok FROM e
