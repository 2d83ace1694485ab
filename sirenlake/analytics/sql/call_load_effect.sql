WITH loads AS (
    SELECT
        seq,
        count(*) OVER (
            PARTITION BY incident_borough ORDER BY call_ms RANGE BETWEEN 3600000 PRECEDING AND 1 PRECEDING
        ) AS calls
    FROM nyc_calls
    WHERE call_ms IS NOT NULL AND incident_borough IS NOT NULL
)
SELECT
    area,
    coalesce(list_max([1::BIGINT << power FOR power IN range(40) IF 1::BIGINT << power <= calls]), 0) AS load_band,
    count(*) AS num_incidents,
    avg(calls) AS avg_load,
    sum(minutes)::DOUBLE / count(minutes) AS avg_response_minutes
FROM nyc_fires
JOIN loads USING (seq)
GROUP BY ALL
