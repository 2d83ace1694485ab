-- The fires of every named area on every observed day, zeros included.
SELECT area, day, count(incident_id) AS fires
FROM (
    SELECT DISTINCT area, unnest((SELECT list(DISTINCT day) FROM stored_incidents WHERE day IS NOT NULL)) AS day
    FROM areas
)
LEFT JOIN area_fires USING (area, day)
WHERE area IS NOT NULL
GROUP BY area, day
