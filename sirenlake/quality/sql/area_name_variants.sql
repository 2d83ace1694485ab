SELECT
    incident_borough AS area,
    first(incident_borough) OVER (
        PARTITION BY lower(strip_accents(regexp_replace(incident_borough, '[\s\pZ]', '', 'g')))
        ORDER BY count(*) DESC, min(seq)
    ) AS usual_name,
    count(*) AS n_records,
    min(seq) AS first_seq
FROM nyc_raw
WHERE incident_borough IS NOT NULL
GROUP BY incident_borough
QUALIFY area <> usual_name
