-- How the examples of every run's set have changed since the run was submitted.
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
), runs AS (
  SELECT run_id, image_set, submitted_at FROM run_opts JOIN train_runs USING (run_id)
), times AS (
  SELECT DISTINCT image_set, submitted_at AS moment FROM runs WHERE image_set IS NOT NULL
  UNION ALL SELECT DISTINCT image_set, CAST(NULL AS TIMESTAMP) FROM runs WHERE image_set IS NOT NULL
), img AS (
  SELECT image_set, moment, record_no, arg_max(pixels, (ingested_at, image_id)) AS pixels FROM digit_images JOIN times USING (image_set)
  WHERE pixels IS NOT NULL AND height = 28 AND width = 28 AND octet_length(pixels) = 784 AND (moment IS NULL OR ingested_at <= moment) GROUP BY 1, 2, 3
), lab AS (
  SELECT image_set, moment, record_no, arg_max(label, (ingested_at, label_id)) AS label FROM digit_labels JOIN times USING (image_set)
  WHERE moment IS NULL OR ingested_at <= moment GROUP BY 1, 2, 3
), ex AS (
  SELECT i.image_set, i.moment, i.record_no, pixels, label FROM img i
  JOIN lab l ON i.image_set = l.image_set AND i.record_no = l.record_no AND i.moment IS NOT DISTINCT FROM l.moment WHERE label BETWEEN 0 AND 9
), matched AS (
  SELECT r.run_id, t.record_no AS was, n.record_no AS is_now, t.label <> n.label AS relabelled, t.pixels <> n.pixels AS replaced
  FROM (SELECT run_id, ex.* FROM runs JOIN ex ON runs.image_set = ex.image_set AND ex.moment = runs.submitted_at) t
  FULL JOIN (SELECT run_id, ex.* FROM runs JOIN ex ON runs.image_set = ex.image_set AND ex.moment IS NULL) n ON t.run_id = n.run_id AND t.record_no = n.record_no
  JOIN runs r ON r.run_id = coalesce(t.run_id, n.run_id)
), counts AS (
  SELECT run_id, count(was) AS n_then, count(is_now) AS n_now, count(*) FILTER (was IS NULL) AS n_added, count(*) FILTER (is_now IS NULL) AS n_removed,
         count(*) FILTER (relabelled) AS n_relabelled, count(*) FILTER (replaced) AS n_replaced
  FROM matched GROUP BY 1
)
SELECT run_id, image_set, coalesce(n_then, 0) AS n_then, coalesce(n_now, 0) AS n_now, coalesce(n_added, 0) AS n_added, coalesce(n_removed, 0) AS n_removed,
       coalesce(n_relabelled, 0) AS n_relabelled, coalesce(n_replaced, 0) AS n_replaced,
       coalesce(n_added + n_removed + n_relabelled + n_replaced, 0) > 0 AS outdated
FROM runs LEFT JOIN counts USING (run_id)
