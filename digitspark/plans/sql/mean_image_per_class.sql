-- Average scaled pixel value (byte / 256) of each class at each pixel position.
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
px AS (
  SELECT label, CAST(i AS INTEGER) AS pixel, CAST(('0x' || substr(hex(pixels), 2 * i + 1, 2)) AS INTEGER) AS b
  FROM ex, range(784) t(i)
)
SELECT label, pixel, pixel // 28 AS row, pixel % 28 AS col, avg(b / 256.0) AS mean, count(*) AS n
FROM px GROUP BY label, pixel
