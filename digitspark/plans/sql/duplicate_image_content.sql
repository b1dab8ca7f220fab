-- Groups of valid images (one per image_id) whose pixel bytes are identical.
WITH v AS (
  SELECT DISTINCT image_id, image_set, pixels FROM digit_images
  WHERE pixels IS NOT NULL AND height = 28 AND width = 28 AND octet_length(pixels) = 784
)
SELECT min(image_id) AS group_key, count(DISTINCT image_id) AS n_images, count(DISTINCT image_set) AS n_sets,
       list_sort(list(DISTINCT image_id)) AS image_ids
FROM v GROUP BY pixels HAVING count(DISTINCT image_id) >= 2
