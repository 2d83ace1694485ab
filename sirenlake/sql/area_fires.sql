-- One row per link between a stored NYC incident and a named area.
SELECT area, incident_id, incident_date, day, period, response_minutes AS minutes
FROM stored_incidents
JOIN incident_areas USING (incident_id)
JOIN areas USING (area_id)
WHERE city = 'NYC' AND area IS NOT NULL
