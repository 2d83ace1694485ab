WITH fields AS (
    SELECT incident_number, seq, field, value
    FROM nyc_raw UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (seq, batch_no, incident_number))))
    WHERE incident_number <> ''
)
SELECT
    incident_number,
    max(seq) AS seq,
    field,
    first(value ORDER BY fields.seq) AS first_value,
    last(value ORDER BY fields.seq) AS latest_value
FROM fields
GROUP BY incident_number, field
HAVING first_value IS DISTINCT FROM latest_value
