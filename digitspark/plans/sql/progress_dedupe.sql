-- The progress log without re-sent copies.
SELECT DISTINCT * FROM progress_log
