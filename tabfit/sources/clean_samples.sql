-- Clean curve samples: the latest delivery per sample, kept only when it is valid.
WITH latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY sample_id ORDER BY ingested_at DESC) AS rn
        FROM curve_points
    ) WHERE rn = 1
),
checked AS (
    SELECT l.*, s.x_min, s.x_max, s.series_id IS NOT NULL AS known
    FROM latest l LEFT JOIN curve_series s ON l.series_id = s.series_id
)
SELECT sample_id, series_id, x, y, y_true, recorded_at, ingested_at,
       lower(regexp_replace(regexp_replace(source, '‐', '-', 'g'), '^\s+|\s+$', '', 'g')) AS source
FROM checked
WHERE x IS NOT NULL AND y IS NOT NULL AND isfinite(x) AND isfinite(y)
  AND known AND x >= x_min AND x <= x_max
