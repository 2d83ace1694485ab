SELECT
    row_number() OVER (ORDER BY is_new, body_id, place) AS response_no,
    len(records) AS n_records,
    records[1] ->> 'incident_number' AS first_incident,
    records[-1] ->> 'incident_number' AS last_incident
FROM (
    SELECT false AS is_new, file_id AS body_id, response_no AS place, records FROM archive_responses WHERE city = 'NYC'
    UNION ALL
    SELECT true, page_id, 1, records FROM good_pages WHERE city = 'NYC'
)
