SELECT row_number() OVER (ORDER BY seq) AS incident_id, seq, time_hhmm, minutes::DOUBLE AS response_minutes
FROM la_responses
WHERE seq IN (SELECT seq FROM la_raw ORDER BY seq LIMIT 100)
