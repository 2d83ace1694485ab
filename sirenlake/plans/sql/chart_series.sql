SELECT chart, row_number() OVER (PARTITION BY chart ORDER BY label NULLS FIRST) AS position, label, value
FROM (
    SELECT 'fires_per_area' AS chart, area AS label, num_incidents::DOUBLE AS value FROM stored_area_counts
    UNION ALL
    SELECT lower(city) || '_response_minutes', period, sum(response_minutes)::DOUBLE / count(response_minutes)
    FROM stored_incidents
    WHERE response_minutes IS NOT NULL
    GROUP BY city, period
)
