SELECT
    area,
    day::VARCHAR AS incident_date,
    fires AS num_incidents,
    avg(fires) OVER baseline AS baseline_mean,
    stddev_pop(fires) OVER baseline AS baseline_sd
FROM area_days
WINDOW baseline AS (PARTITION BY area ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER baseline = 28 AND fires > baseline_mean + 3 * baseline_sd + 1e-9
