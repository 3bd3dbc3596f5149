-- Each clean sample's x expanded into the powers x^1 .. x^15.
WITH latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY sample_id ORDER BY ingested_at DESC) AS rn
        FROM curve_points
    ) WHERE rn = 1
),
clean AS (
    SELECT l.sample_id, l.series_id, l.x
    FROM latest l JOIN curve_series s ON l.series_id = s.series_id
    WHERE l.x IS NOT NULL AND l.y IS NOT NULL AND isfinite(l.x) AND isfinite(l.y)
      AND l.x >= s.x_min AND l.x <= s.x_max
)
SELECT sample_id, series_id, list_transform(range(1, 16), lambda k: pow(x, k)) AS features FROM clean
