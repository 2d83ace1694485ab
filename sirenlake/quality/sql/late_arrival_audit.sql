WITH lags AS (
    SELECT
        batch_no,
        call_ms,
        arg_max(incident_datetime, call_ms) OVER earlier AS frontier,
        max(call_ms) OVER earlier - call_ms AS lag_ms
    FROM nyc_calls
    WINDOW earlier AS (ORDER BY batch_no GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT
    batch_no,
    count(*) AS n_records,
    count(*) - count(call_ms) AS n_undated,
    frontier,
    count(*) FILTER (lag_ms > 86400000) AS n_late,
    median(lag_ms) FILTER (lag_ms > 86400000) / 3600000 AS median_lag_hours
FROM lags
GROUP BY ALL
