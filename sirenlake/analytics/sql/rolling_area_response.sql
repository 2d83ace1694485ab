SELECT DISTINCT
    area,
    incident_date,
    count(*) OVER (PARTITION BY area, day) AS num_incidents,
    count(*) OVER recent AS num_28d,
    (sum(minutes) OVER recent)::DOUBLE / count(minutes) OVER recent AS avg_28d_minutes
FROM area_fires
WHERE day IS NOT NULL
WINDOW recent AS (PARTITION BY area ORDER BY day RANGE BETWEEN INTERVAL 27 DAY PRECEDING AND CURRENT ROW)
