-- Class of the largest of the first ten features of each valid 'wide' point,
-- 0-based, the first position winning ties.
WITH one AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY point_id) AS rn FROM feature_points
    ) WHERE rn = 1
),
wide AS (
    SELECT point_id, label, list_slice(features, 1, 10) AS s
    FROM one
    WHERE set_name = 'wide' AND features IS NOT NULL AND len(features) = 16
      AND list_bool_and(list_transform(features, lambda v: v IS NOT NULL AND isfinite(v)))
      AND label IS NOT NULL AND label >= 0 AND label <= 9
)
SELECT point_id, label, CAST(list_position(s, list_max(s)) - 1 AS BIGINT) AS pred FROM wide
