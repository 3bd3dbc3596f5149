-- Confusion counts (true label by predicted class, all 100 cells) of stored
-- network 7001 on the valid test images: pixels / 255, then each layer's
-- a W + b with its activation (relu or linear); the prediction is the first
-- position of the largest output.
WITH one AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY image_id) AS rn FROM image_samples
    ) WHERE rn = 1
),
test AS (
    SELECT image_id, label, list_transform(flatten(image), lambda p: CAST(p AS DOUBLE) / 255.0) AS x
    FROM one
    WHERE image IS NOT NULL AND len(image) = 28
      AND list_bool_and(list_transform(image, lambda r: r IS NOT NULL AND len(r) = 28
              AND list_bool_and(list_transform(r, lambda v: v IS NOT NULL AND v >= 0 AND v <= 255))))
      AND label IS NOT NULL AND label >= 0 AND label <= 9
      AND lower(regexp_replace(regexp_replace(split, '‐', '-', 'g'), '^\s+|\s+$', '', 'g')) = 'test'
),
l0 AS (SELECT fan_in AS i0, fan_out AS o0, activation AS act0, w AS w0, b AS b0 FROM net_layers WHERE model_id = 7001 AND layer = 0 LIMIT 1),
l1 AS (SELECT fan_out AS o1, activation AS act1, w AS w1, b AS b1 FROM net_layers WHERE model_id = 7001 AND layer = 1 LIMIT 1),
hidden AS (
    SELECT t.image_id, t.label,
           list_transform(range(o0), lambda j: list_sum(list_transform(range(i0), lambda i: x[i + 1] * w0[i * o0 + j + 1])) + b0[j + 1]) AS z0,
           act0, o0, o1, act1, w1, b1
    FROM test t, l0, l1
),
activated AS (
    SELECT image_id, label, o0, o1, act1, w1, b1,
           CASE WHEN act0 = 'relu' THEN list_transform(z0, lambda v: greatest(v, 0.0)) ELSE z0 END AS h
    FROM hidden
),
scored AS (
    SELECT image_id, label,
           list_transform(range(o1), lambda j: list_sum(list_transform(range(o0), lambda i: h[i + 1] * w1[i * o1 + j + 1])) + b1[j + 1]) AS out
    FROM activated
),
preds AS (
    SELECT label, CAST(list_position(out, list_max(out)) - 1 AS BIGINT) AS pred FROM scored
),
cells AS (
    SELECT a.range AS label, b.range AS pred FROM range(10) a, range(10) b
)
SELECT c.label, c.pred, count(p.label) AS n
FROM cells c LEFT JOIN preds p ON p.label = c.label AND p.pred = c.pred
GROUP BY c.label, c.pred
