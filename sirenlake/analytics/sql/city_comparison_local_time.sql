WITH moves AS (
    SELECT 'LA' AS city, gmt.label AS period, local.label AS local_period
    FROM periods AS gmt
    JOIN periods AS local ON local.opens::TIME = gmt.opens::TIME - INTERVAL 8 HOUR
)
SELECT
    coalesce(local_period, period) AS period,
    count(*) FILTER (city = 'NYC') AS n_nyc,
    count(*) FILTER (city = 'LA') AS n_la,
    (sum(minutes) FILTER (city = 'NYC'))::DOUBLE / count(minutes) FILTER (city = 'NYC') AS nyc_minutes,
    (sum(minutes) FILTER (city = 'LA'))::DOUBLE / count(minutes) FILTER (city = 'LA') AS la_minutes,
    nyc_minutes - la_minutes AS diff_minutes
FROM response_times
LEFT JOIN moves USING (city, period)
GROUP BY 1
