-- Every value z of every valid feature vector with relu, leaky relu (slope
-- 0.01), sigmoid and their derivatives (0 at z = 0 for relu), and the soft
-- threshold at 0.5.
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
vals AS (
    SELECT point_id, unnest(range(0, len(features))) AS pos, unnest(features) AS z FROM valid
)
SELECT point_id, CAST(pos AS INTEGER) AS pos, z,
       CAST(CASE WHEN z > 0 THEN z ELSE 0.0 END AS DOUBLE) AS relu,
       CAST(CASE WHEN z > 0 THEN 1.0 ELSE 0.0 END AS DOUBLE) AS relu_d,
       CAST(CASE WHEN z > 0 THEN z ELSE 0.01 * z END AS DOUBLE) AS leaky,
       CAST(CASE WHEN z > 0 THEN 1.0 ELSE 0.01 END AS DOUBLE) AS leaky_d,
       1.0 / (1.0 + exp(-z)) AS sigmoid,
       (1.0 / (1.0 + exp(-z))) * (1.0 - 1.0 / (1.0 + exp(-z))) AS sigmoid_d,
       CAST(sign(z) * greatest(abs(z) - 0.5, 0.0) AS DOUBLE) AS soft
FROM vals
