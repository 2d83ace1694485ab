SELECT
    area_id,
    area,
    link.incident_id AS link_incident_id,
    fire.incident_id,
    incident_date,
    time_hhmm,
    response_minutes::DOUBLE AS response_minutes
FROM areas
LEFT JOIN incident_areas AS link USING (area_id)
LEFT JOIN nyc_history AS fire ON fire.incident_id = link.incident_id
