-- Each example's pixel bytes divided by 256 as one row-major feature vector.
WITH ex AS (
  SELECT b.image_set, b.record_no, b.pixels, c.label
  FROM (
    SELECT image_set, record_no, arg_max(pixels, (ingested_at, image_id)) AS pixels
    FROM digit_images
    WHERE pixels IS NOT NULL AND height = 28 AND width = 28 AND octet_length(pixels) = 784
    GROUP BY image_set, record_no
  ) b JOIN (
    SELECT image_set, record_no, arg_max(label, (ingested_at, label_id)) AS label
    FROM digit_labels GROUP BY image_set, record_no
  ) c USING (image_set, record_no)
  WHERE c.label BETWEEN 0 AND 9
)
SELECT image_set, record_no, label,
       list_transform(range(784), lambda i: CAST(('0x' || substr(hex(pixels), 2 * i + 1, 2)) AS INTEGER) / 256.0) AS features
FROM ex
