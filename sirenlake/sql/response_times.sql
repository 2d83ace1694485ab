-- The stored incidents that have minutes, with LA corrected for midnight.
SELECT
    city,
    incident_id,
    time_hhmm,
    period,
    response_minutes + if(city = 'LA' AND response_minutes < 0, 1440, 0) AS minutes
FROM stored_incidents
WHERE response_minutes IS NOT NULL
