WITH runs AS (
    SELECT list(incident_id) OVER three AS ids, list((time_hhmm, response_minutes)) OVER three AS content
    FROM la_history
    WINDOW three AS (ORDER BY incident_id ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
), repeats AS (
    SELECT ids, min(ids) OVER (PARTITION BY content) AS first_ids
    FROM runs
    WHERE len(content) = 3
    QUALIFY ids > first_ids
)
SELECT incident_id, min(original_id) AS original_id
FROM (SELECT unnest(ids) AS incident_id, unnest(first_ids) AS original_id FROM repeats)
GROUP BY ALL
