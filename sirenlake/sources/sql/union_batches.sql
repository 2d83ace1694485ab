WITH archived AS (
    SELECT
        seq,
        file_id,
        NULL::BIGINT AS batch_no,
        record ->> 'incident_number' AS incident_number,
        record ->> 'incident_creation_time_gmt' AS incident_creation_time_gmt,
        record ->> 'on_scene_time_gmt' AS on_scene_time_gmt,
        record ->> 'first_in_district' AS first_in_district,
        record ->> 'unit_type' AS unit_type
    FROM archive_records
    WHERE city = 'LA'
)
SELECT * FROM archived
UNION ALL BY NAME
SELECT * REPLACE ((SELECT coalesce(max(seq), 0) FROM archived) + row_number() OVER (ORDER BY seq) AS seq) FROM la_raw
