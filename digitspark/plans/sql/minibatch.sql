-- Full mini-batches of 128 consecutive shuffled examples of the main set.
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
s AS (
  SELECT image_set, record_no, image_id, row_number() OVER (ORDER BY md5('10:' || image_id), image_id) - 1 AS pos
  FROM ex WHERE image_set = 's3://lab-digits-archive/sets/main/'
)
SELECT image_set, record_no, image_id, pos, pos // 128 AS batch FROM s
WHERE pos // 128 < (SELECT count(*) FROM s) // 128
