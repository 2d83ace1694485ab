-- LA records of every origin that have an on-scene time, with the reason to reject them or else their values.
WITH records AS (
    SELECT 'raw' AS origin, * FROM la_raw
    UNION ALL BY NAME
    SELECT
        origin,
        body_id,
        record_no,
        record ->> 'incident_creation_time_gmt' AS incident_creation_time_gmt,
        record ->> 'on_scene_time_gmt' AS on_scene_time_gmt
    FROM json_records
    WHERE city = 'LA'
), clocks AS (
    SELECT
        *,
        '([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d\.\d{1,6}' AS clock,
        try_cast(if(regexp_full_match(incident_creation_time_gmt, clock), incident_creation_time_gmt, NULL) AS TIME)
            AS created,
        try_cast(if(regexp_full_match(on_scene_time_gmt, clock), on_scene_time_gmt, NULL) AS TIME) AS arrived
    FROM records
    WHERE on_scene_time_gmt IS NOT NULL
)
SELECT
    clocks.*,
    date_diff('microsecond', created, arrived) AS micros,
    CASE WHEN incident_creation_time_gmt IS NULL THEN 'missing_field' WHEN micros IS NULL THEN 'bad_time' END AS reason,
    left(created::VARCHAR, 5) AS time_hhmm,
    label AS period,
    printf('%.2f', micros / 1e6 / 60)::DECIMAL(12, 2) AS minutes,
    printf('%.2f', if(micros < 0, micros + 86400000000, micros) / 1e6 / 60)::DECIMAL(12, 2) AS wrapped_minutes
FROM clocks
LEFT JOIN periods ON left(created::VARCHAR, 5) BETWEEN opens AND closes
