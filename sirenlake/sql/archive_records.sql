-- The archived records as JSON, numbered within their file and within their archive.
SELECT
    city,
    file_id,
    response_no,
    row_number() OVER (PARTITION BY city, file_id ORDER BY response_no, place) AS record_no,
    row_number() OVER (PARTITION BY city ORDER BY file_id, response_no, place) - 1 AS seq,
    record
FROM (
    SELECT city, file_id, response_no, generate_subscripts(records, 1) AS place, unnest(records) AS record
    FROM archive_responses
)
