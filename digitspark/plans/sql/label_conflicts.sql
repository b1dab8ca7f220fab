-- Groups of identical example images that carry more than one distinct label.
WITH ex AS (
  SELECT b.image_set, b.record_no, b.image_id, b.pixels, c.label
  FROM (
    SELECT image_set, record_no, arg_max(image_id, (ingested_at, image_id)) AS image_id,
           arg_max(pixels, (ingested_at, image_id)) AS pixels
    FROM digit_images
    WHERE pixels IS NOT NULL AND height = 28 AND width = 28 AND octet_length(pixels) = 784
    GROUP BY image_set, record_no
  ) b JOIN (
    SELECT image_set, record_no, arg_max(label, (ingested_at, label_id)) AS label
    FROM digit_labels GROUP BY image_set, record_no
  ) c USING (image_set, record_no)
  WHERE c.label BETWEEN 0 AND 9
),
lc AS (SELECT pixels, label, count(*) AS n FROM ex GROUP BY pixels, label),
g AS (
  SELECT pixels, list_sort(list(label)) AS labels, arg_max(label, (n, -label)) AS majority_label
  FROM lc GROUP BY pixels HAVING count(*) > 1
)
SELECT min(ex.image_id) AS group_key, count(*) AS n_records, any_value(g.labels) AS labels,
       any_value(g.majority_label) AS majority_label,
       list_sort(list({'image_set': ex.image_set, 'record_no': ex.record_no, 'label': ex.label})) AS records
FROM ex JOIN g USING (pixels) GROUP BY ex.pixels
