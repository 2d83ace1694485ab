-- Both cities' stored incidents with their period, and their day if the date is a real one.
SELECT
    stored.*,
    coalesce(label, 'Unknown') AS period,
    CASE WHEN regexp_full_match(incident_date, '\d{4}-\d\d-\d\d') THEN try_cast(incident_date AS DATE) END AS day
FROM (SELECT 'NYC' AS city, * FROM nyc_history UNION ALL BY NAME SELECT 'LA' AS city, * FROM la_history) AS stored
LEFT JOIN periods ON time_hhmm BETWEEN opens AND closes
