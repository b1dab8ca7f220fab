-- Per rank-0 checkpoint and layer: sizes and norms of weights and biases.
SELECT run_id, epoch, layer, count(*) FILTER (WHERE in_idx >= 0) AS n_weights, count(*) FILTER (WHERE in_idx = -1) AS n_biases,
       sqrt(coalesce(sum(value * value) FILTER (WHERE in_idx >= 0 AND NOT (isnan(value) OR isinf(value))), 0)) AS weight_l2,
       sqrt(coalesce(sum(value * value) FILTER (WHERE in_idx = -1 AND NOT (isnan(value) OR isinf(value))), 0)) AS bias_l2,
       max(abs(value)) FILTER (WHERE NOT (isnan(value) OR isinf(value))) AS max_abs,
       count(*) FILTER (WHERE isnan(value) OR isinf(value)) AS n_nonfinite
FROM param_checkpoints WHERE rank = 0 GROUP BY 1, 2, 3
