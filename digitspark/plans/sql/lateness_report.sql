-- Per run: how late progress records arrived after their batch ended.
WITH log AS (SELECT DISTINCT * FROM progress_log),
t AS (SELECT run_id, (epoch_us(logged_at) - epoch_us(event_time)) / 1e6 AS late FROM log)
SELECT run_id, count(*) AS rows, count(CASE WHEN late > 60 THEN 1 END) AS late_rows,
       count(CASE WHEN late < 0 THEN 1 END) AS early_rows, max(late) AS max_lateness_s,
       count(CASE WHEN late > 60 THEN 1 END) / count(*) AS late_share
FROM t GROUP BY run_id
