-- Per run: the largest committed rank-0 epoch, its latest file row and the committed epoch count.
WITH c AS (SELECT * FROM checkpoint_files WHERE rank = 0 AND committed)
SELECT run_id, max(epoch) AS epoch, arg_max(path, (epoch, written_at, path)) AS path,
       arg_max(written_at, (epoch, written_at, path)) AS written_at, count(DISTINCT epoch) AS n_committed
FROM c GROUP BY run_id
