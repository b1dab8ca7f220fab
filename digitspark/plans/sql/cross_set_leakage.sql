-- Pairs of an example of the main set and an example of another set with equal pixels.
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
)
SELECT t.record_no AS train_record_no, o.image_set AS other_set, o.record_no AS other_record_no,
       t.label AS train_label, o.label AS other_label, t.label = o.label AS same_label
FROM ex t JOIN ex o ON t.pixels = o.pixels
WHERE t.image_set = 's3://lab-digits-archive/sets/main/' AND o.image_set <> 's3://lab-digits-archive/sets/main/'
