-- Per-series catalogue: normalised owner, counts of clean and rejected
-- samples (by their latest delivery), x range, target mean and population
-- variance, mean squared noise (y - y_true) and the recorded-time range.
WITH latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY sample_id ORDER BY ingested_at DESC) AS rn
        FROM curve_points
    ) WHERE rn = 1
),
checked AS (
    SELECT l.*, (s.series_id IS NOT NULL AND l.x IS NOT NULL AND l.y IS NOT NULL AND isfinite(l.x) AND isfinite(l.y)
                 AND l.x >= s.x_min AND l.x <= s.x_max) AS ok
    FROM latest l LEFT JOIN curve_series s ON l.series_id = s.series_id
),
stats AS (
    SELECT series_id,
           count(*) FILTER (WHERE ok) AS n_clean,
           count(*) FILTER (WHERE NOT ok) AS n_rejected,
           min(x) FILTER (WHERE ok) AS x_lo, max(x) FILTER (WHERE ok) AS x_hi,
           avg(y) FILTER (WHERE ok) AS y_mean, var_pop(y) FILTER (WHERE ok) AS y_var,
           avg((y - y_true) * (y - y_true)) FILTER (WHERE ok) AS noise_mse,
           min(recorded_at) FILTER (WHERE ok) AS first_recorded, max(recorded_at) FILTER (WHERE ok) AS last_recorded
    FROM checked GROUP BY series_id
)
SELECT s.series_id, s.func,
       lower(regexp_replace(regexp_replace(s.owner, '‐', '-', 'g'), '^\s+|\s+$', '', 'g')) AS owner,
       coalesce(t.n_clean, 0) AS n_clean, coalesce(t.n_rejected, 0) AS n_rejected,
       t.x_lo, t.x_hi, t.y_mean, t.y_var, t.noise_mse, t.first_recorded, t.last_recorded
FROM curve_series s LEFT JOIN stats t ON s.series_id = t.series_id
