SELECT
    area,
    coalesce(sum(fires), 0)::BIGINT AS num_incidents,
    count(day) AS n_days,
    avg(fires) AS avg_per_day,
    first(day::VARCHAR ORDER BY fires DESC, day) FILTER (fires > 0) AS peak_date,
    coalesce(max(fires), 0) AS peak_count
FROM (SELECT DISTINCT area FROM areas WHERE area IS NOT NULL)
LEFT JOIN area_days USING (area)
GROUP BY area
