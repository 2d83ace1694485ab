SELECT
    area,
    count(*) AS num_incidents,
    count(*) FILTER (minutes <= 7) / count(*) AS on_time_share,
    list(minutes::DOUBLE ORDER BY minutes)[(90 * count(*) + 99) // 100] AS needed_minutes,
    10 * count(*) FILTER (minutes <= 7) >= 9 * count(*) AS meets_target
FROM area_fires
WHERE minutes IS NOT NULL
GROUP BY area
