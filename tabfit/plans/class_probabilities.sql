-- Softmax of the first ten features of each valid 'wide' point.
WITH one AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY point_id) AS rn FROM feature_points
    ) WHERE rn = 1
),
spec AS (
    SELECT * FROM (VALUES ('blobs', 2, NULL, 2), ('parabola', 1, 1, NULL), ('multi_out', 3, 2, NULL),
                          ('binary', 4, NULL, 1), ('wide', 16, NULL, 9)) AS t(set_name, width, target_width, label_max)
),
valid AS (
    SELECT o.point_id, o.set_name, o.features, o.label
    FROM one o JOIN spec s ON o.set_name = s.set_name
    WHERE o.features IS NOT NULL AND len(o.features) = s.width
      AND list_bool_and(list_transform(o.features, lambda v: v IS NOT NULL AND isfinite(v)))
      AND CASE WHEN s.target_width IS NOT NULL
               THEN o.target IS NOT NULL AND len(o.target) = s.target_width
                    AND list_bool_and(list_transform(o.target, lambda v: v IS NOT NULL AND isfinite(v)))
               ELSE o.label IS NOT NULL AND o.label >= 0 AND o.label <= s.label_max END
),
scores AS (
    SELECT point_id, list_slice(features, 1, 10) AS s FROM valid WHERE set_name = 'wide'
)
SELECT point_id,
       list_transform(s, lambda v: exp(v - list_max(s)) / list_sum(list_transform(s, lambda w: exp(w - list_max(s))))) AS probs
FROM scores
