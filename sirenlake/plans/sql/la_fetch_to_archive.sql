SELECT
    row_number() OVER (ORDER BY origin = 'feed', body_id, record_no) AS record_no,
    record ->> 'incident_number' AS incident_number,
    record ->> 'incident_creation_time_gmt' AS incident_creation_time_gmt,
    record ->> 'on_scene_time_gmt' AS on_scene_time_gmt
FROM json_records
WHERE city = 'LA'
