SELECT period, count(*) AS num_incidents, sum(minutes)::DOUBLE / count(minutes) AS avg_response_minutes
FROM nyc_fires
GROUP BY period
