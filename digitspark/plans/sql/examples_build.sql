-- Clean labelled images: latest valid image and latest in-range current label per record.
WITH img AS (
  SELECT DISTINCT * FROM digit_images
  WHERE pixels IS NOT NULL AND height = 28 AND width = 28 AND octet_length(pixels) = 784
), best AS (
  SELECT image_set, record_no, arg_max(image_id, (ingested_at, image_id)) AS image_id,
         arg_max(pixels, (ingested_at, image_id)) AS pixels
  FROM img GROUP BY image_set, record_no
), cur AS (
  SELECT image_set, record_no, arg_max(label, (ingested_at, label_id)) AS label
  FROM digit_labels GROUP BY image_set, record_no
)
SELECT b.image_set, b.record_no, b.image_id, b.pixels, c.label
FROM best b JOIN cur c USING (image_set, record_no)
WHERE c.label BETWEEN 0 AND 9
