-- Mini-batch plan of series 1000's training rows for epochs 0..2: per epoch the
-- rows are ranked by the md5 draw of '6114:epoch<e>:<sample_id>' (ties by
-- sample_id) and cut into consecutive batches of 32, the short last one kept.
WITH latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY sample_id ORDER BY ingested_at DESC) AS rn
        FROM curve_points
    ) WHERE rn = 1
),
train AS (
    SELECT l.sample_id
    FROM latest l JOIN curve_series s ON l.series_id = s.series_id
    WHERE l.series_id = 1000 AND l.x IS NOT NULL AND l.y IS NOT NULL AND isfinite(l.x) AND isfinite(l.y)
      AND l.x >= s.x_min AND l.x <= s.x_max
      AND (('0x' || substr(md5('6114:split:' || CAST(l.sample_id AS VARCHAR)), 1, 8))::BIGINT + 0.5) / 4294967296.0 >= 0.2
),
drawn AS (
    SELECT e.epoch, t.sample_id,
           (('0x' || substr(md5('6114:epoch' || CAST(e.epoch AS VARCHAR) || ':' || CAST(t.sample_id AS VARCHAR)), 1, 8))::BIGINT + 0.5)
               / 4294967296.0 AS v
    FROM train t, range(3) AS e(epoch)
),
ranked AS (
    SELECT epoch, sample_id, row_number() OVER (PARTITION BY epoch ORDER BY v, sample_id) AS r FROM drawn
)
SELECT CAST(epoch AS INTEGER) AS epoch, sample_id, CAST((r - 1) // 32 AS BIGINT) AS batch, CAST((r - 1) % 32 AS INTEGER) AS pos
FROM ranked
