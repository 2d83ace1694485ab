WITH entries AS (
    SELECT city, file_id, seq, entry.key AS field, arg_max(entry.type, entry.id) AS kind
    FROM archive_records, json_each(record) AS entry
    GROUP BY ALL
)
SELECT
    city,
    field,
    count(*) FILTER (kind = 'VARCHAR') AS n_text,
    count(*) FILTER (kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS n_number,
    count(*) FILTER (kind = 'NULL') AS n_null,
    count(*) FILTER (kind IN ('BOOLEAN', 'ARRAY', 'OBJECT')) AS n_other,
    any_value(n_records) - count(*) AS n_missing,
    min(file_id) AS first_file_id
FROM entries
JOIN (SELECT city, count(*) AS n_records FROM archive_records GROUP BY city) USING (city)
GROUP BY city, field
