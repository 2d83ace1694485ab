SELECT
    incident_number,
    seq,
    unit_type,
    time_hhmm,
    wrapped_minutes::DOUBLE AS response_minutes,
    max(wrapped_minutes::DOUBLE) OVER incident AS last_minutes,
    count(*) OVER incident AS n_responses
FROM la_responses
WHERE incident_number IS NOT NULL
WINDOW incident AS (PARTITION BY incident_number)
QUALIFY row_number() OVER (incident ORDER BY wrapped_minutes, seq) = 1
