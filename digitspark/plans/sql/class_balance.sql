-- Examples per (image set, class) and per class over all sets, with shares and class names.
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
cells AS (
  SELECT image_set, label, count(*) AS n FROM ex GROUP BY image_set, label
  UNION ALL
  SELECT NULL, label, count(*) FROM ex GROUP BY label
), tot AS (
  SELECT image_set, count(*) AS t FROM ex GROUP BY image_set
  UNION ALL SELECT NULL, count(*) FROM ex
)
SELECT c.image_set, c.label, k.name, c.n, c.n / t.t AS share
FROM cells c JOIN tot t ON c.image_set IS NOT DISTINCT FROM t.image_set
LEFT JOIN digit_classes k ON k.class_id = c.label
