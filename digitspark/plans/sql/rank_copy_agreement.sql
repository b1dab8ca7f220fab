-- Copies written by other ranks compared with the rank-0 copy.
WITH m AS (SELECT run_id, epoch, layer, out_idx, in_idx, value FROM param_checkpoints WHERE rank = 0),
c AS (SELECT * FROM param_checkpoints WHERE rank > 0),
r AS (SELECT DISTINCT run_id, epoch, rank FROM c),
e AS (SELECT m.*, r.rank FROM m JOIN r USING (run_id, epoch)),
j AS (
  SELECT coalesce(e.run_id, c.run_id) AS run_id, coalesce(e.epoch, c.epoch) AS epoch, coalesce(e.rank, c.rank) AS rank,
         e.value AS v0, c.value AS v
  FROM e FULL OUTER JOIN c ON e.run_id = c.run_id AND e.epoch = c.epoch AND e.rank = c.rank
    AND e.layer = c.layer AND e.out_idx = c.out_idx AND e.in_idx = c.in_idx
)
SELECT run_id, epoch, rank, count(*) FILTER (WHERE v0 IS NOT NULL AND v IS NOT NULL) AS n_common,
       count(*) FILTER (WHERE v0 IS NOT NULL AND v IS NOT NULL AND NOT (v0 = v OR (isnan(v0) AND isnan(v)))) AS n_differ,
       count(*) FILTER (WHERE v IS NULL) AS missing, count(*) FILTER (WHERE v0 IS NULL) AS extra,
       count(*) FILTER (WHERE v IS NULL OR v0 IS NULL OR NOT (v0 = v OR (isnan(v0) AND isnan(v)))) = 0 AS identical
FROM j GROUP BY 1, 2, 3
