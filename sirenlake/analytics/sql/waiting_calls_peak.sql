WITH latest AS (
    SELECT incident_borough AS area, call_ms, arrival_ms
    FROM nyc_calls
    QUALIFY coalesce(incident_number, '') = '' OR seq = max(seq) OVER (PARTITION BY incident_number)
), waits AS (
    SELECT * FROM latest WHERE area IS NOT NULL AND arrival_ms - call_ms BETWEEN 1 AND 86400000
), moments AS (
    SELECT DISTINCT area, unnest([call_ms, epoch_ms(date_trunc('day', epoch_ms(arrival_ms)))]) AS ms FROM waits
), queues AS (
    SELECT area, strftime(epoch_ms(ms), '%Y-%m-%dT%H:%M:%S.%g') AS moment, count(*) AS waiting
    FROM moments
    JOIN waits USING (area)
    WHERE call_ms <= ms AND ms < arrival_ms
    GROUP BY ALL
)
SELECT area, first(moment ORDER BY waiting DESC, moment) AS peak_time, max(waiting) AS n_waiting
FROM queues
GROUP BY area, left(moment, 10)
