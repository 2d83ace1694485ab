SELECT
    body_id AS page_id,
    record_no,
    city,
    record ->> 'incident_number' AS incident_number,
    record ->> if(city = 'NYC', 'first_activation_datetime', 'incident_creation_time_gmt') AS start_text,
    record ->> if(city = 'NYC', 'incident_response_seconds_qy', 'on_scene_time_gmt') AS response_text
FROM json_records
WHERE origin = 'feed'
    AND if(city = 'NYC', (record ->> 'incident_classification_group') = 'Structural Fires', response_text IS NOT NULL)
