SELECT
    city,
    row_number() OVER (PARTITION BY city ORDER BY period) AS position,
    period,
    sum(response_minutes)::DOUBLE / count(response_minutes) AS avg_response_minutes
FROM stored_incidents
WHERE response_minutes IS NOT NULL
GROUP BY city, period
