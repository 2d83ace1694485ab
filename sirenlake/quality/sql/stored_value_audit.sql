SELECT city, problem, count(*) AS num_incidents, min(incident_id) AS first_id
FROM (
    SELECT city, incident_id, unnest([
        if(city = 'NYC' AND day IS NULL, 'bad_date', NULL),
        if(regexp_full_match(time_hhmm, '([01]\d|2[0-3]):[0-5]\d'), NULL, 'bad_time'),
        CASE
            WHEN response_minutes IS NULL THEN 'no_minutes'
            WHEN response_minutes = 0 THEN 'zero_minutes'
            WHEN response_minutes < 0 THEN 'negative_minutes'
            WHEN response_minutes > 60 THEN 'over_an_hour'
        END
    ]) AS problem
    FROM stored_incidents
)
WHERE problem IS NOT NULL
GROUP BY ALL
