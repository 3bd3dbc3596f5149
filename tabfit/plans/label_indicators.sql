-- Each valid labelled image's class as ten indicators (1.0 at the label).
WITH one AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY image_id) AS rn FROM image_samples
    ) WHERE rn = 1
),
valid AS (
    SELECT image_id, label
    FROM one
    WHERE image IS NOT NULL AND len(image) = 28
      AND list_bool_and(list_transform(image, lambda r: r IS NOT NULL AND len(r) = 28
              AND list_bool_and(list_transform(r, lambda v: v IS NOT NULL AND v >= 0 AND v <= 255))))
      AND label IS NOT NULL AND label >= 0 AND label <= 9
      AND lower(regexp_replace(regexp_replace(split, '‐', '-', 'g'), '^\s+|\s+$', '', 'g')) IN ('train', 'test')
)
SELECT image_id, label, list_transform(range(10), lambda i: CAST(CASE WHEN i = label THEN 1.0 ELSE 0.0 END AS DOUBLE)) AS one_hot
FROM valid
