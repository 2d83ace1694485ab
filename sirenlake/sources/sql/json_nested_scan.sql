SELECT
    seq,
    file_id,
    response_no,
    record ->> 'incident_classification_group' AS incident_classification_group,
    record ->> 'valid_incident_rspns_time_indc' AS valid_incident_rspns_time_indc,
    record ->> 'first_activation_datetime' AS first_activation_datetime,
    record ->> 'incident_response_seconds_qy' AS incident_response_seconds_qy,
    record ->> 'incident_borough' AS incident_borough
FROM archive_records
WHERE city = 'NYC'
