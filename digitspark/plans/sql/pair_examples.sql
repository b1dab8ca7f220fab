-- Latest image and current label per record, keeping unmatched records of either side.
WITH img AS (
  SELECT image_set, record_no, arg_max(image_id, (ingested_at, image_id)) AS image_id
  FROM digit_images GROUP BY image_set, record_no
), lab AS (
  SELECT image_set, record_no, arg_max(label, (ingested_at, label_id)) AS label
  FROM digit_labels GROUP BY image_set, record_no
)
SELECT coalesce(i.image_set, l.image_set) AS image_set, coalesce(i.record_no, l.record_no) AS record_no,
       i.image_id, l.label,
       CASE WHEN i.image_id IS NOT NULL AND l.record_no IS NOT NULL THEN 'paired'
            WHEN i.image_id IS NOT NULL THEN 'image_only' ELSE 'label_only' END AS status
FROM img i FULL OUTER JOIN lab l ON i.image_set = l.image_set AND i.record_no = l.record_no
