SELECT
    incident_date,
    count(*) AS num_incidents,
    sum(minutes)::DOUBLE / count(minutes) AS avg_response_minutes,
    count(*) FILTER (batch_no = (SELECT max(batch_no) FROM nyc_raw)) AS n_added
FROM nyc_fires
GROUP BY incident_date
