-- Every distinct label record: range, currency, supersession and image presence.
WITH d AS (SELECT DISTINCT * FROM digit_labels),
cur AS (
  SELECT image_set, record_no, arg_max(label_id, (ingested_at, label_id)) AS cur_id,
         arg_max(label, (ingested_at, label_id)) AS cur_label
  FROM digit_labels GROUP BY image_set, record_no
),
imgs AS (SELECT DISTINCT image_set, record_no FROM digit_images)
SELECT d.label_id, d.image_set, d.record_no, d.label, d.label BETWEEN 0 AND 9 AS in_range,
       d.label_id = c.cur_id AS current,
       CASE WHEN d.label_id = c.cur_id THEN NULL ELSE c.cur_id END AS superseded_by,
       d.label_id <> c.cur_id AND d.label <> c.cur_label AS changed,
       i.image_set IS NOT NULL AS has_image
FROM d JOIN cur c USING (image_set, record_no)
LEFT JOIN imgs i USING (image_set, record_no)
