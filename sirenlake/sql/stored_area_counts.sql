-- The links to existing incidents of every area name.
SELECT area, count(linked.area_id) AS num_incidents
FROM areas
LEFT JOIN (SELECT area_id FROM incident_areas SEMI JOIN nyc_history USING (incident_id)) AS linked USING (area_id)
GROUP BY area
