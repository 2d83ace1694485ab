WITH placed AS (
    SELECT *, (sum(len(records)) OVER (ORDER BY file_id, response_no) - len(records)) // 1000 AS block
    FROM archive_responses
    WHERE city = 'NYC'
)
SELECT
    dense_rank() OVER (ORDER BY block) AS file_no,
    row_number() OVER (PARTITION BY block ORDER BY file_id, placed.response_no) AS response_no,
    len(records) AS n_records,
    records[1] ->> 'incident_number' AS first_incident,
    records[-1] ->> 'incident_number' AS last_incident
FROM placed
