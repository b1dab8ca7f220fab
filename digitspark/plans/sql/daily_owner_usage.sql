-- Training work per account and UTC day.
WITH log AS (SELECT DISTINCT * FROM progress_log)
SELECT r.owner, CAST(timezone('UTC', l.event_time) AS DATE) AS day, count(DISTINCT l.run_id) AS runs,
       count(*) AS batches, sum(n) AS samples, coalesce(sum(elapsed_s), 0) AS seconds
FROM log l LEFT JOIN train_runs r USING (run_id) GROUP BY 1, 2
