SELECT
    seq // 1000 + 1 AS file_no,
    count(*) AS n_records,
    first(file_id ORDER BY seq) AS first_source_id,
    last(file_id ORDER BY seq) AS last_source_id,
    first(record ->> 'incident_number' ORDER BY seq) AS first_incident,
    last(record ->> 'incident_number' ORDER BY seq) AS last_incident
FROM archive_records
WHERE city = 'LA'
GROUP BY file_no
