WITH used AS (
    SELECT *, (sum(response_minutes) OVER week)::DOUBLE / count(response_minutes) OVER week AS period_mean
    FROM stored_incidents
    WHERE day IS NOT NULL AND response_minutes IS NOT NULL
    WINDOW week AS (PARTITION BY period)
)
SELECT
    isodow(day) AS weekday,
    period,
    count(*) AS num_incidents,
    sum(response_minutes)::DOUBLE / count(response_minutes) AS avg_response_minutes,
    avg_response_minutes / nullif(any_value(period_mean), 0) AS ratio_to_period
FROM used
GROUP BY ALL
