-- Every distinct image record with its copy count and first failing check.
WITH d AS (
  SELECT image_id, any_value(image_set) AS image_set, any_value(record_no) AS record_no,
         any_value(height) AS height, any_value(width) AS width, any_value(pixels) AS pixels, count(*) AS copies
  FROM digit_images GROUP BY image_id
), r AS (
  SELECT *, CAST(octet_length(pixels) AS INTEGER) AS n_bytes,
    CASE WHEN pixels IS NULL THEN 'null_pixels'
         WHEN height <> 28 OR width <> 28 THEN 'bad_shape'
         WHEN octet_length(pixels) <> height * width THEN 'bad_length' END AS reason
  FROM d
)
SELECT image_id, image_set, record_no, n_bytes, copies, reason IS NULL AS valid, reason FROM r
