-- The rank-0 parameters of every checkpoint, as written and read back.
SELECT run_id, epoch, layer, out_idx, in_idx, value FROM param_checkpoints WHERE rank = 0
