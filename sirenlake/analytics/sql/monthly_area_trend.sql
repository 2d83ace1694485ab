WITH months AS (
    SELECT area, date_trunc('month', day) AS start, count(*) AS fires, sum(minutes)::DOUBLE / count(minutes) AS mean
    FROM area_fires
    WHERE day IS NOT NULL
    GROUP BY ALL
)
SELECT
    now.area,
    strftime(now.start, '%Y-%m') AS month,
    now.fires AS num_incidents,
    now.mean AS avg_response_minutes,
    now.fires - month_ago.fires AS count_change,
    year_ago.mean AS year_ago_minutes,
    1 + (SELECT count(*) FROM months AS other WHERE other.start = now.start AND other.fires > now.fires) AS area_rank
FROM months AS now
LEFT JOIN months AS month_ago ON month_ago.area = now.area AND month_ago.start = now.start - INTERVAL 1 MONTH
LEFT JOIN months AS year_ago ON year_ago.area = now.area AND year_ago.start = now.start - INTERVAL 1 YEAR
