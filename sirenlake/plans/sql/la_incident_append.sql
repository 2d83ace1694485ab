SELECT incident_id, time_hhmm, response_minutes::DOUBLE AS response_minutes FROM la_history
UNION ALL
SELECT
    (SELECT coalesce(max(incident_id), 0) FROM la_history) + row_number() OVER (ORDER BY seq),
    time_hhmm,
    minutes::DOUBLE
FROM la_responses
