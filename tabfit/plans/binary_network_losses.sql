-- Binary losses of stored network 7006 over every valid point of the binary
-- set: logit log loss max(z,0) - z y + log(1 + exp(-|z|)), log loss of the
-- sigmoid probability clipped to [1e-12, 1 - 1e-12], and accuracy of z > 0.
WITH one AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY point_id) AS rn FROM feature_points
    ) WHERE rn = 1
),
pts AS (
    SELECT point_id, label, features AS x FROM one
    WHERE set_name = 'binary' AND features IS NOT NULL AND len(features) = 4
      AND list_bool_and(list_transform(features, lambda v: v IS NOT NULL AND isfinite(v)))
      AND label IS NOT NULL AND label >= 0 AND label <= 1
),
l0 AS (SELECT fan_in AS i0, fan_out AS o0, activation AS act0, w AS w0, b AS b0 FROM net_layers WHERE model_id = 7006 AND layer = 0 LIMIT 1),
l1 AS (SELECT fan_out AS o1, w AS w1, b AS b1 FROM net_layers WHERE model_id = 7006 AND layer = 1 LIMIT 1),
hidden AS (
    SELECT p.point_id, p.label, o0, o1, w1, b1, act0,
           list_transform(range(o0), lambda j: list_sum(list_transform(range(i0), lambda i: x[i + 1] * w0[i * o0 + j + 1])) + b0[j + 1]) AS z0
    FROM pts p, l0, l1
),
activated AS (
    SELECT point_id, label, o0, o1, w1, b1,
           CASE act0 WHEN 'relu' THEN list_transform(z0, lambda v: greatest(v, 0.0))
                     WHEN 'leaky_relu' THEN list_transform(z0, lambda v: CASE WHEN v > 0 THEN v ELSE 0.01 * v END)
                     WHEN 'sigmoid' THEN list_transform(z0, lambda v: 1.0 / (1.0 + exp(-v)))
                     ELSE z0 END AS h
    FROM hidden
),
scored AS (
    SELECT point_id, label,
           list_transform(range(o1), lambda j: list_sum(list_transform(range(o0), lambda i: h[i + 1] * w1[i * o1 + j + 1])) + b1[j + 1]) AS out
    FROM activated
),
z AS (SELECT out[1] AS z, CAST(label AS DOUBLE) AS y FROM scored),
p AS (SELECT z, y, least(greatest(1.0 / (1.0 + exp(-z)), 1e-12), 1.0 - 1e-12) AS pc FROM z)
SELECT count(*) AS n,
       avg(greatest(z, 0.0) - z * y + ln(1.0 + exp(-abs(z)))) AS bce_logits,
       avg(-(y * ln(pc) + (1.0 - y) * ln(1.0 - pc))) AS bce,
       avg(CASE WHEN (z > 0) = (y = 1.0) THEN 1.0 ELSE 0.0 END) AS accuracy
FROM p
