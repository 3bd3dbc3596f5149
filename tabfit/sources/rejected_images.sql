-- Images rejected at ingest, one row per image_id, with the first failed rule:
-- missing image, not 28 rows of 28 values, a value outside 0..255, missing
-- label, label outside 0..9, split other than train / test after trimming,
-- lower-casing and mapping the Unicode hyphen.
WITH one AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY image_id) AS rn FROM image_samples
    ) WHERE rn = 1
),
checked AS (
    SELECT image_id, upload_batch,
           CASE WHEN image IS NULL THEN 'missing_image'
                WHEN len(image) <> 28 OR NOT list_bool_and(list_transform(image, lambda r: r IS NOT NULL AND len(r) = 28
                         AND list_bool_and(list_transform(r, lambda v: v IS NOT NULL)))) THEN 'bad_shape'
                WHEN NOT list_bool_and(list_transform(image, lambda r: list_bool_and(list_transform(r, lambda v: v >= 0 AND v <= 255)))) THEN 'bad_value'
                WHEN label IS NULL THEN 'missing_label'
                WHEN label < 0 OR label > 9 THEN 'bad_label'
                WHEN lower(regexp_replace(regexp_replace(split, '‐', '-', 'g'), '^\s+|\s+$', '', 'g')) NOT IN ('train', 'test') THEN 'bad_split'
           END AS reason
    FROM one
)
SELECT image_id, reason, upload_batch FROM checked WHERE reason IS NOT NULL
