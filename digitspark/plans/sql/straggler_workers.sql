-- Workers slower than half the median speed of their run and epoch.
WITH log AS (SELECT DISTINCT * FROM progress_log),
w AS (SELECT run_id, epoch, worker, sum(n) / sum(elapsed_s) AS speed FROM log WHERE elapsed_s > 0 GROUP BY 1, 2, 3),
m AS (SELECT run_id, epoch, median(speed) AS median FROM w GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT w.run_id, w.epoch, w.worker, speed, median, speed / median AS ratio
FROM w JOIN m USING (run_id, epoch) WHERE speed < 0.5 * median
