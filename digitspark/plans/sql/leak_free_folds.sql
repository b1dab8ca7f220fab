-- Every image record's validation fold; records with equal pixels share one.
WITH img AS (
  SELECT image_set, record_no, arg_max(image_id, (ingested_at, image_id)) AS image_id, arg_max(pixels, (ingested_at, image_id)) AS pixels
  FROM digit_images WHERE pixels IS NOT NULL AND height = 28 AND width = 28 AND octet_length(pixels) = 784 GROUP BY 1, 2
), keyed AS (SELECT *, min(image_id) OVER (PARTITION BY pixels) AS group_key FROM img)
SELECT image_set, record_no, image_id, group_key, CAST(((group_key % 5) + 5) % 5 AS INTEGER) AS fold FROM keyed
