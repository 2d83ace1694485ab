SELECT incident_id, area_id, area
FROM (SELECT row_number() OVER (ORDER BY seq) AS incident_id, area FROM nyc_fires)
JOIN (
    SELECT area, row_number() OVER (ORDER BY min(seq)) AS area_id
    FROM nyc_candidates
    WHERE origin = 'raw' AND area IS NOT NULL
    GROUP BY area
) USING (area)
