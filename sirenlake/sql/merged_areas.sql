-- The area table after the boroughs of nyc_raw are merged into it.
WITH seen AS (
    SELECT area, min(seq) AS first_seq FROM nyc_candidates WHERE origin = 'raw' AND area IS NOT NULL GROUP BY area
)
SELECT area_id, area, first_seq, false AS is_new FROM areas LEFT JOIN seen USING (area)
UNION ALL
SELECT (SELECT coalesce(max(area_id), 0) FROM areas) + row_number() OVER (ORDER BY first_seq), area, first_seq, true
FROM seen ANTI JOIN areas USING (area)
