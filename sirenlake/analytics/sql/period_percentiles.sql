SELECT
    city,
    period,
    n AS num_incidents,
    sorted[(50 * n + 99) // 100] AS p50_minutes,
    sorted[(90 * n + 99) // 100] AS p90_minutes,
    sorted[(99 * n + 99) // 100] AS p99_minutes,
    sorted[n] AS max_minutes
FROM (
    SELECT city, period, count(*) AS n, list(minutes::DOUBLE ORDER BY minutes) AS sorted
    FROM response_times
    GROUP BY ALL
)
