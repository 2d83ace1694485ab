SELECT
    row_number() OVER (ORDER BY seq) AS incident_id,
    seq,
    incident_date,
    time_hhmm,
    minutes::DOUBLE AS response_minutes
FROM nyc_fires
QUALIFY incident_id <= 100
