-- Current label per record after applying every delivery as an upsert.
WITH d AS (SELECT DISTINCT * FROM digit_labels)
SELECT image_set, record_no,
       arg_max(label_id, (ingested_at, label_id)) AS label_id,
       arg_max(label, (ingested_at, label_id)) AS label,
       arg_max(ingested_at, (ingested_at, label_id)) AS ingested_at,
       count(DISTINCT label_id) AS n_versions,
       count(DISTINCT label) > 1 AS changed
FROM d GROUP BY image_set, record_no
