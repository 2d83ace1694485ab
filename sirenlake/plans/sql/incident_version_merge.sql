SELECT
    incident_number,
    seq,
    min(seq) OVER incident AS first_seq,
    count(*) OVER incident AS n_records,
    valid_incident_rspns_time_indc,
    first_activation_datetime,
    incident_response_seconds_qy,
    incident_borough
FROM nyc_raw
WHERE incident_number <> ''
WINDOW incident AS (PARTITION BY incident_number)
QUALIFY seq = max(seq) OVER incident
