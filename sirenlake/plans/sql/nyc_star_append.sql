WITH used AS (SELECT incident_id FROM nyc_history UNION ALL SELECT incident_id FROM incident_areas)
SELECT
    (SELECT coalesce(max(incident_id), 0) FROM used) + row_number() OVER (ORDER BY seq) AS incident_id,
    seq,
    incident_date,
    time_hhmm,
    minutes::DOUBLE AS response_minutes,
    area_id
FROM nyc_fires
LEFT JOIN (SELECT area, min(area_id) AS area_id FROM merged_areas GROUP BY area) USING (area)
