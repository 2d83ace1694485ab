WITH survivors AS (
    SELECT area_id AS old_id, first(area_id) OVER spellings AS new_id, first(area) OVER spellings AS name
    FROM areas
    WINDOW spellings AS (
        PARTITION BY lower(strip_accents(regexp_replace(area, '[\s\pZ]', '', 'g'))), if(area IS NULL, area_id, NULL)
        ORDER BY area_id
    )
)
SELECT incident_id, new_id AS area_id, name AS area, count(*) AS n_links
FROM incident_areas
JOIN nyc_history USING (incident_id)
JOIN survivors ON old_id = incident_areas.area_id
GROUP BY ALL
