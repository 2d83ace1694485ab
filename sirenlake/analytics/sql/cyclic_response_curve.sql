WITH used AS (
    SELECT city, minutes, hour(try_cast(time_hhmm AS TIME)) * 60 + minute(try_cast(time_hhmm AS TIME)) AS own
    FROM response_times
    WHERE regexp_full_match(time_hhmm, '([01]\d|2[0-3]):[0-5]\d')
)
SELECT
    city,
    printf('%02d:%02d', centre // 60, centre % 60) AS time_hhmm,
    count(minutes) AS num_incidents,
    sum(minutes)::DOUBLE / count(minutes) AS avg_response_minutes
FROM (SELECT city, unnest(range(1440)) AS centre FROM used GROUP BY city)
LEFT JOIN (SELECT city, minutes, (own - unnest(range(-60, 60)) + 1440) % 1440 AS centre FROM used) USING (city, centre)
GROUP BY city, centre
