-- Seeded train/test assignment of the clean curve samples: u from the md5 of
-- '6114:split:<sample_id>', test when u < 0.2.
WITH latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY sample_id ORDER BY ingested_at DESC) AS rn
        FROM curve_points
    ) WHERE rn = 1
),
clean AS (
    SELECT l.sample_id, l.series_id
    FROM latest l JOIN curve_series s ON l.series_id = s.series_id
    WHERE l.x IS NOT NULL AND l.y IS NOT NULL AND isfinite(l.x) AND isfinite(l.y)
      AND l.x >= s.x_min AND l.x <= s.x_max
),
hashed AS (
    SELECT sample_id, series_id,
           (('0x' || substr(md5('6114:split:' || CAST(sample_id AS VARCHAR)), 1, 8))::BIGINT + 0.5) / 4294967296.0 AS u
    FROM clean
)
SELECT sample_id, series_id, u, CASE WHEN u < 0.2 THEN 'test' ELSE 'train' END AS split
FROM hashed
