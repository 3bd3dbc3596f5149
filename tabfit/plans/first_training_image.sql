-- The training image with the smallest image_id of each class, with its name
-- and scaled pixels.
WITH one AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY image_id) AS rn FROM image_samples
    ) WHERE rn = 1
),
valid AS (
    SELECT image_id, label, image,
           lower(regexp_replace(regexp_replace(split, '‐', '-', 'g'), '^\s+|\s+$', '', 'g')) AS split
    FROM one
    WHERE image IS NOT NULL AND len(image) = 28
      AND list_bool_and(list_transform(image, lambda r: r IS NOT NULL AND len(r) = 28
              AND list_bool_and(list_transform(r, lambda v: v IS NOT NULL AND v >= 0 AND v <= 255))))
      AND label IS NOT NULL AND label >= 0 AND label <= 9
),
firsts AS (
    SELECT label, min(image_id) AS image_id FROM valid WHERE split = 'train' GROUP BY label
)
SELECT f.label, n.name, f.image_id, list_transform(flatten(v.image), lambda p: CAST(p AS DOUBLE) / 255.0) AS features
FROM firsts f JOIN valid v ON v.image_id = f.image_id LEFT JOIN class_names n ON n.label = f.label
