-- Per series and power k = 1..15: mean and population standard deviation of
-- x^k over the training rows (u >= 0.2), scale 1 for a constant power, and the
-- training row count.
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
),
train AS (
    SELECT series_id, x FROM clean
    WHERE (('0x' || substr(md5('6114:split:' || CAST(sample_id AS VARCHAR)), 1, 8))::BIGINT + 0.5) / 4294967296.0 >= 0.2
),
powered AS (
    SELECT series_id, CAST(k AS INTEGER) AS term, pow(x, k) AS v FROM train, range(1, 16) AS t(k)
)
SELECT series_id, term, avg(v) AS mean,
       CASE WHEN stddev_pop(v) > 0 THEN stddev_pop(v) ELSE 1.0 END AS scale,
       count(*) AS n_train
FROM powered GROUP BY series_id, term
