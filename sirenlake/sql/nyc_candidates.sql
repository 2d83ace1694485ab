-- Flagged structural fires of every origin, with the reason to reject them or else their values.
WITH records AS (
    SELECT 'raw' AS origin, * FROM nyc_raw
    UNION ALL BY NAME
    SELECT
        origin,
        body_id,
        record_no,
        record ->> 'incident_classification_group' AS incident_classification_group,
        record ->> 'valid_incident_rspns_time_indc' AS valid_incident_rspns_time_indc,
        record ->> 'first_activation_datetime' AS first_activation_datetime,
        record ->> 'incident_response_seconds_qy' AS incident_response_seconds_qy,
        record ->> 'incident_borough' AS incident_borough
    FROM json_records
    WHERE city = 'NYC'
)
SELECT
    records.*,
    incident_borough AS area,
    CASE WHEN regexp_full_match(incident_response_seconds_qy, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
        THEN try_cast(incident_response_seconds_qy AS DOUBLE)
    END AS seconds,
    CASE
        WHEN first_activation_datetime IS NULL OR incident_response_seconds_qy IS NULL THEN 'missing_field'
        WHEN NOT contains(first_activation_datetime, 'T') THEN 'bad_time'
        WHEN seconds IS NULL OR abs(seconds) >= 1e11 THEN 'bad_number'
    END AS reason,
    split_part(first_activation_datetime, 'T', 1) AS incident_date,
    left(split_part(first_activation_datetime, 'T', 2), 5) AS time_hhmm,
    coalesce(label, 'Unknown') AS period,
    try_cast(printf('%.2f', seconds / 60) AS DECIMAL(12, 2)) AS minutes
FROM records
LEFT JOIN periods ON left(split_part(first_activation_datetime, 'T', 2), 5) BETWEEN opens AND closes
WHERE incident_classification_group = 'Structural Fires' AND valid_incident_rspns_time_indc = 'Y'
