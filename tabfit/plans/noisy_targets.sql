-- Seeded Gaussian noise on the noiseless target, every row: sigma 0.1 times a
-- Box-Muller normal from the md5 draws of '6114:noise1:<id>' and '6114:noise2:<id>'.
WITH latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY sample_id ORDER BY ingested_at DESC) AS rn
        FROM curve_points
    ) WHERE rn = 1
),
clean AS (
    SELECT l.sample_id, l.series_id, l.x, l.y, l.y_true
    FROM latest l JOIN curve_series s ON l.series_id = s.series_id
    WHERE l.x IS NOT NULL AND l.y IS NOT NULL AND isfinite(l.x) AND isfinite(l.y)
      AND l.x >= s.x_min AND l.x <= s.x_max
),
drawn AS (
    SELECT sample_id, y_true,
           (('0x' || substr(md5('6114:split:' || CAST(sample_id AS VARCHAR)), 1, 8))::BIGINT + 0.5) / 4294967296.0 AS u,
           (('0x' || substr(md5('6114:noise1:' || CAST(sample_id AS VARCHAR)), 1, 8))::BIGINT + 0.5) / 4294967296.0 AS u1,
           (('0x' || substr(md5('6114:noise2:' || CAST(sample_id AS VARCHAR)), 1, 8))::BIGINT + 0.5) / 4294967296.0 AS u2
    FROM clean
)
SELECT sample_id, CASE WHEN u < 0.2 THEN 'test' ELSE 'train' END AS split, y_true,
       y_true + 0.1 * sqrt(-2.0 * ln(u1)) * cos(2.0 * pi() * u2) AS y_noisy
FROM drawn
