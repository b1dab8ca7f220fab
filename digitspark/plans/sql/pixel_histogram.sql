-- Count of each pixel byte value per image set over valid images (one per image_id).
WITH v AS (
  SELECT DISTINCT image_id, image_set, pixels FROM digit_images
  WHERE pixels IS NOT NULL AND height = 28 AND width = 28 AND octet_length(pixels) = 784
), px AS (
  SELECT image_set, CAST(('0x' || substr(hex(pixels), 2 * i + 1, 2)) AS INTEGER) AS value
  FROM v, range(784) t(i)
), nimg AS (SELECT image_set, count(*) AS k FROM v GROUP BY 1)
SELECT px.image_set, value, count(*) AS count, count(*) / (784.0 * any_value(k)) AS share
FROM px JOIN nimg USING (image_set) GROUP BY px.image_set, value
