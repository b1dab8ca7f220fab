-- The progress log streamed once in stored order: every record once (one micro-batch, so nothing is late).
SELECT DISTINCT * FROM progress_log
