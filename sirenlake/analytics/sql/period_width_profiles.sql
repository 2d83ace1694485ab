WITH widths AS (
    SELECT width_hours, printf('%02d:00', hour) AS opens, printf('%02d:59', hour + width_hours - 1) AS closes
    FROM (SELECT width_hours, unnest(range(0, 24, width_hours)) AS hour FROM unnest([1, 2, 3, 4, 6]) AS _(width_hours))
), copies AS (
    SELECT *, unnest([1, 2, 3, 4, 6]) AS width FROM nyc_history WHERE response_minutes IS NOT NULL
)
SELECT
    width::BIGINT AS width_hours,
    coalesce(opens || ' - ' || closes, 'Unknown') AS period,
    count(*) AS num_incidents,
    sum(response_minutes)::DOUBLE / count(response_minutes) AS avg_response_minutes
FROM copies
LEFT JOIN widths ON width = widths.width_hours AND time_hhmm BETWEEN opens AND closes
GROUP BY ALL
