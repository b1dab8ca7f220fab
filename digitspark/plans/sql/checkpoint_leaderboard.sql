-- Every run's latest usable checkpoint scored on the examples of its own image set, ranked by accuracy.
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
f AS (
  SELECT run_id, epoch, arg_max(committed, (written_at, file_id)) AS committed,
         arg_max(n_params, (written_at, file_id)) AS n_params
  FROM checkpoint_files WHERE rank = 0 GROUP BY 1, 2
), pc AS (
  SELECT run_id, epoch, count(*) AS present, count(CASE WHEN isnan(value) OR isinf(value) THEN 1 END) AS bad
  FROM param_checkpoints WHERE rank = 0 GROUP BY 1, 2
), u AS (
  SELECT f.run_id, f.epoch FROM f JOIN pc USING (run_id, epoch)
  WHERE coalesce(f.committed, false) AND pc.present = f.n_params AND pc.bad = 0
), lu AS (SELECT run_id, max(epoch) AS epoch, count(*) AS n_usable FROM u GROUP BY run_id),
busiest AS (SELECT run_id FROM lu ORDER BY n_usable DESC, run_id LIMIT 1),
models AS (SELECT run_id, epoch, run_id AS model FROM lu),
w AS (
  SELECT m.model, p.layer, p.out_idx, p.in_idx, p.value FROM param_checkpoints p JOIN models m USING (run_id, epoch) WHERE p.rank = 0
), nl AS (SELECT model, max(layer) AS n_layers FROM w GROUP BY model),
ex AS (
  SELECT b.image_set, b.record_no, b.image_id, b.pixels, c.label
  FROM (
    SELECT image_set, record_no, arg_max(image_id, (ingested_at, image_id)) AS image_id,
           arg_max(pixels, (ingested_at, image_id)) AS pixels
    FROM digit_images
    WHERE pixels IS NOT NULL AND height = 28 AND width = 28 AND octet_length(pixels) = 784
    GROUP BY image_set, record_no
  ) b JOIN (
    SELECT image_set, record_no, arg_max(label, (ingested_at, label_id)) AS label
    FROM digit_labels GROUP BY image_set, record_no
  ) c USING (image_set, record_no)
  WHERE c.label BETWEEN 0 AND 9
), inputs AS (SELECT m.model, ex.* FROM ex JOIN run_opts o ON o.image_set = ex.image_set JOIN (SELECT DISTINCT model FROM models) m ON m.model = o.run_id), a0 AS (
  SELECT x.model, x.image_set, x.record_no, CAST(i AS INTEGER) AS idx,
         CAST(('0x' || substr(hex(x.pixels), 2 * i + 1, 2)) AS INTEGER) / 256.0 AS a
  FROM inputs x, range(784) t(i)
), z1 AS (
  SELECT a0.model, a0.image_set, a0.record_no, w.out_idx AS idx, sum(w.value * a0.a) AS s
  FROM a0 JOIN w ON w.model = a0.model AND w.layer = 1 AND w.in_idx = a0.idx GROUP BY 1, 2, 3, 4
), z1b AS (
  SELECT z1.model, z1.image_set, z1.record_no, z1.idx, z1.s + b.value AS z
  FROM z1 JOIN w b ON b.model = z1.model AND b.layer = 1 AND b.in_idx = -1 AND b.out_idx = z1.idx
), a1 AS (SELECT model, image_set, record_no, idx, greatest(z, 0.0) AS a FROM z1b),
z2 AS (
  SELECT a1.model, a1.image_set, a1.record_no, w.out_idx AS idx, sum(w.value * a1.a) AS s
  FROM a1 JOIN w ON w.model = a1.model AND w.layer = 2 AND w.in_idx = a1.idx GROUP BY 1, 2, 3, 4
), z2b AS (
  SELECT z2.model, z2.image_set, z2.record_no, z2.idx, z2.s + b.value AS z
  FROM z2 JOIN w b ON b.model = z2.model AND b.layer = 2 AND b.in_idx = -1 AND b.out_idx = z2.idx
), a2 AS (
  SELECT z2b.model, image_set, record_no, idx, greatest(z, 0.0) AS a FROM z2b JOIN nl USING (model) WHERE n_layers > 2
), z3 AS (
  SELECT a2.model, a2.image_set, a2.record_no, w.out_idx AS idx, sum(w.value * a2.a) AS s
  FROM a2 JOIN w ON w.model = a2.model AND w.layer = 3 AND w.in_idx = a2.idx GROUP BY 1, 2, 3, 4
), z3b AS (
  SELECT z3.model, z3.image_set, z3.record_no, z3.idx, z3.s + b.value AS z
  FROM z3 JOIN w b ON b.model = z3.model AND b.layer = 3 AND b.in_idx = -1 AND b.out_idx = z3.idx
), logit AS (
  SELECT z2b.* FROM z2b JOIN nl USING (model) WHERE n_layers = 2
  UNION ALL SELECT * FROM z3b
), mx AS (SELECT model, image_set, record_no, max(z) AS m FROM logit GROUP BY 1, 2, 3),
e AS (SELECT l.model, l.image_set, l.record_no, l.idx, exp(l.z - mx.m) AS e, l.z - mx.m AS zs FROM logit l JOIN mx USING (model, image_set, record_no)),
tot AS (SELECT model, image_set, record_no, sum(e) AS se FROM e GROUP BY 1, 2, 3),
prob AS (SELECT e.model, e.image_set, e.record_no, e.idx, e.e / tot.se AS p, e.zs - ln(tot.se) AS logp FROM e JOIN tot USING (model, image_set, record_no)),
scored AS (
  SELECT p.model, p.image_set, p.record_no, any_value(x.label) AS label,
         arg_max(p.idx, (p.p, -p.idx)) AS prediction,
         -max(CASE WHEN p.idx = x.label THEN p.logp END) AS loss
  FROM prob p JOIN inputs x USING (model, image_set, record_no)
  GROUP BY p.model, p.image_set, p.record_no
)
SELECT rank() OVER (ORDER BY accuracy DESC) AS rank, s.* FROM (
     SELECT model AS run_id, any_value(lu.epoch) AS epoch, any_value(x.image_set) AS image_set, count(*) AS n,
            count(CASE WHEN prediction = scored.label THEN 1 END) AS n_correct,
            count(CASE WHEN prediction = scored.label THEN 1 END) / count(*) AS accuracy, avg(loss) AS mean_loss
     FROM scored JOIN lu ON lu.run_id = scored.model JOIN inputs x USING (model, image_set, record_no)
     GROUP BY model) s
