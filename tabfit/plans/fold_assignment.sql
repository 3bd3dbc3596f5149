-- Five folds per series: clean samples ranked by the md5 draw of
-- '6114:fold:<sample_id>' (ties by sample_id), fold = (rank - 1) mod 5.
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
    SELECT sample_id, series_id,
           (('0x' || substr(md5('6114:fold:' || CAST(sample_id AS VARCHAR)), 1, 8))::BIGINT + 0.5) / 4294967296.0 AS v
    FROM clean
)
SELECT sample_id, series_id,
       CAST((row_number() OVER (PARTITION BY series_id ORDER BY v, sample_id) - 1) % 5 AS INTEGER) AS fold
FROM drawn
