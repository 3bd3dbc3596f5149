-- Valid images per split and class (every class of 0..9 in train and test,
-- empty ones with 0), then one total row per split (label null) and a grand
-- total (split and label null).
WITH one AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY image_id) AS rn FROM image_samples
    ) WHERE rn = 1
),
valid AS (
    SELECT image_id, label,
           lower(regexp_replace(regexp_replace(split, '‐', '-', 'g'), '^\s+|\s+$', '', 'g')) AS split
    FROM one
    WHERE image IS NOT NULL AND len(image) = 28
      AND list_bool_and(list_transform(image, lambda r: r IS NOT NULL AND len(r) = 28
              AND list_bool_and(list_transform(r, lambda v: v IS NOT NULL AND v >= 0 AND v <= 255))))
      AND label IS NOT NULL AND label >= 0 AND label <= 9
),
kept AS (
    SELECT * FROM valid WHERE split IN ('train', 'test')
),
cells AS (
    SELECT s.split, c.label FROM (VALUES ('train'), ('test')) AS s(split), range(10) AS c(label)
)
SELECT c.split, c.label, n.name, count(k.image_id) AS n
FROM cells c LEFT JOIN kept k ON k.split = c.split AND k.label = c.label
LEFT JOIN class_names n ON n.label = c.label
GROUP BY c.split, c.label, n.name
UNION ALL
SELECT s.split, NULL, NULL, count(k.image_id)
FROM (VALUES ('train'), ('test')) AS s(split) LEFT JOIN kept k ON k.split = s.split
GROUP BY s.split
UNION ALL
SELECT NULL, NULL, NULL, count(*) FROM kept
