-- Accuracy and mean loss per true class, with class names.
WITH f AS (
  SELECT run_id, epoch, arg_max(committed, (written_at, file_id)) AS committed,
         arg_max(n_params, (written_at, file_id)) AS n_params
  FROM checkpoint_files WHERE rank = 0 GROUP BY 1, 2
), pc AS (
  SELECT run_id, epoch, count(*) AS present, count(CASE WHEN isnan(value) OR isinf(value) THEN 1 END) AS bad
  FROM param_checkpoints WHERE rank = 0 GROUP BY 1, 2
), pick AS (
  SELECT f.run_id, max(f.epoch) AS epoch FROM f JOIN pc USING (run_id, epoch)
  WHERE coalesce(f.committed, false) AND pc.present = f.n_params AND pc.bad = 0
  GROUP BY f.run_id ORDER BY f.run_id LIMIT 1
), w AS (
  SELECT p.layer, p.out_idx, p.in_idx, p.value FROM param_checkpoints p JOIN pick USING (run_id, epoch) WHERE p.rank = 0
), nl AS (SELECT max(layer) AS n_layers FROM w),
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
), a0 AS (
  SELECT image_set, record_no, CAST(i AS INTEGER) AS idx,
         CAST(('0x' || substr(hex(pixels), 2 * i + 1, 2)) AS INTEGER) / 256.0 AS a
  FROM ex, range(784) t(i)
), z1 AS (
  SELECT a0.image_set, a0.record_no, w.out_idx AS idx, sum(w.value * a0.a) AS s
  FROM a0 JOIN w ON w.layer = 1 AND w.in_idx = a0.idx GROUP BY 1, 2, 3
), z1b AS (
  SELECT z1.image_set, z1.record_no, z1.idx, z1.s + b.value AS z FROM z1 JOIN w b ON b.layer = 1 AND b.in_idx = -1 AND b.out_idx = z1.idx
), a1 AS (SELECT image_set, record_no, idx, greatest(z, 0.0) AS a FROM z1b),
z2 AS (
  SELECT a1.image_set, a1.record_no, w.out_idx AS idx, sum(w.value * a1.a) AS s
  FROM a1 JOIN w ON w.layer = 2 AND w.in_idx = a1.idx GROUP BY 1, 2, 3
), z2b AS (
  SELECT z2.image_set, z2.record_no, z2.idx, z2.s + b.value AS z FROM z2 JOIN w b ON b.layer = 2 AND b.in_idx = -1 AND b.out_idx = z2.idx
), a2 AS (SELECT image_set, record_no, idx, greatest(z, 0.0) AS a FROM z2b WHERE (SELECT n_layers FROM nl) > 2),
z3 AS (
  SELECT a2.image_set, a2.record_no, w.out_idx AS idx, sum(w.value * a2.a) AS s
  FROM a2 JOIN w ON w.layer = 3 AND w.in_idx = a2.idx GROUP BY 1, 2, 3
), z3b AS (
  SELECT z3.image_set, z3.record_no, z3.idx, z3.s + b.value AS z FROM z3 JOIN w b ON b.layer = 3 AND b.in_idx = -1 AND b.out_idx = z3.idx
), logit AS (
  SELECT * FROM z2b WHERE (SELECT n_layers FROM nl) = 2
  UNION ALL SELECT * FROM z3b
), mx AS (SELECT image_set, record_no, max(z) AS m FROM logit GROUP BY 1, 2),
e AS (SELECT l.image_set, l.record_no, l.idx, l.z, exp(l.z - mx.m) AS e, mx.m FROM logit l JOIN mx USING (image_set, record_no)),
tot AS (SELECT image_set, record_no, sum(e) AS se FROM e GROUP BY 1, 2),
prob AS (SELECT e.image_set, e.record_no, e.idx, e.e / tot.se AS p, e.z - e.m - ln(tot.se) AS logp FROM e JOIN tot USING (image_set, record_no)),
scored AS (
  SELECT ex.image_set, ex.record_no, ex.image_id, ex.label,
         list(p.p ORDER BY p.idx) AS probability,
         CAST(arg_max(p.idx, (p.p, -p.idx)) AS INTEGER) AS prediction,
         arg_max(p.idx, (p.p, -p.idx)) = ex.label AS correct,
         -max(CASE WHEN p.idx = ex.label THEN p.logp END) AS loss,
         max(p.p) AS confidence,
         max(CASE WHEN p.idx = ex.label THEN p.p END) AS label_probability
  FROM ex JOIN prob p USING (image_set, record_no)
  GROUP BY ex.image_set, ex.record_no, ex.image_id, ex.label
)
SELECT s.label, any_value(k.name) AS name, count(*) AS n, count(CASE WHEN correct THEN 1 END) AS n_correct, count(CASE WHEN correct THEN 1 END) / count(*) AS accuracy, avg(loss) AS mean_loss FROM scored s LEFT JOIN digit_classes k ON k.class_id = s.label GROUP BY s.label
