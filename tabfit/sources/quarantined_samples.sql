-- Samples whose latest delivery fails validation, with the first failing rule.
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
SELECT sample_id, series_id, ingested_at,
       CASE WHEN x IS NULL THEN 'missing_x'
            WHEN y IS NULL THEN 'missing_y'
            WHEN NOT (isfinite(x) AND isfinite(y)) THEN 'non_finite'
            WHEN NOT known THEN 'unknown_series'
            WHEN x < x_min OR x > x_max THEN 'x_out_of_range' END AS reason
FROM checked
WHERE x IS NULL OR y IS NULL OR NOT (isfinite(x) AND isfinite(y)) OR NOT known OR x < x_min OR x > x_max
