-- Per image set: record counts on each side, valid images, pairs and examples.
WITH ik AS (
  SELECT image_set, record_no,
         max(CASE WHEN pixels IS NOT NULL AND height = 28 AND width = 28 AND octet_length(pixels) = 784 THEN 1 ELSE 0 END) AS valid
  FROM digit_images GROUP BY 1, 2
), lk AS (SELECT DISTINCT image_set, record_no FROM digit_labels),
k AS (
  SELECT coalesce(ik.image_set, lk.image_set) AS image_set, ik.record_no AS i_rec, lk.record_no AS l_rec, ik.valid
  FROM ik FULL OUTER JOIN lk ON ik.image_set = lk.image_set AND ik.record_no = lk.record_no
), img AS (
  SELECT * FROM digit_images
  WHERE pixels IS NOT NULL AND height = 28 AND width = 28 AND octet_length(pixels) = 784
), best AS (SELECT DISTINCT image_set, record_no FROM img),
cur AS (
  SELECT image_set, record_no, arg_max(label, (ingested_at, label_id)) AS label FROM digit_labels GROUP BY 1, 2
), ex AS (
  SELECT b.image_set, count(*) AS n_examples FROM best b JOIN cur c USING (image_set, record_no)
  WHERE c.label BETWEEN 0 AND 9 GROUP BY 1
)
SELECT k.image_set, count(i_rec) AS n_images, count(l_rec) AS n_labels,
       CAST(coalesce(sum(valid), 0) AS BIGINT) AS n_valid_images,
       count(CASE WHEN i_rec IS NOT NULL AND l_rec IS NOT NULL THEN 1 END) AS n_paired,
       coalesce(any_value(ex.n_examples), 0) AS n_examples,
       count(i_rec) = count(l_rec) AS matched
FROM k LEFT JOIN ex USING (image_set) GROUP BY k.image_set
