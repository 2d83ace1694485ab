WITH by_incident AS (
    SELECT incident_id, count(*) AS n_links FROM incident_areas GROUP BY incident_id
), by_area AS (
    SELECT area_id, count(*) AS n_links FROM incident_areas GROUP BY area_id
)
SELECT 'link_without_incident' AS problem, incident_id AS id, n_links
FROM by_incident ANTI JOIN nyc_history USING (incident_id)
UNION ALL
SELECT 'incident_without_link', incident_id, 0 FROM nyc_history ANTI JOIN by_incident USING (incident_id)
UNION ALL
SELECT 'several_links', incident_id, n_links FROM by_incident WHERE n_links > 1
UNION ALL
SELECT 'link_without_area', area_id, n_links FROM by_area ANTI JOIN areas USING (area_id)
UNION ALL
SELECT 'area_without_link', area_id, 0 FROM areas ANTI JOIN by_area USING (area_id)
UNION ALL
SELECT 'unnamed_area', area_id, coalesce(n_links, 0) FROM areas LEFT JOIN by_area USING (area_id) WHERE area IS NULL
UNION ALL
SELECT 'repeated_area_name', area_id, coalesce(n_links, 0)
FROM areas
LEFT JOIN by_area USING (area_id)
WHERE EXISTS (SELECT 1 FROM areas AS lower WHERE lower.area = areas.area AND lower.area_id < areas.area_id)
