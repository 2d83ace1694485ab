SELECT
    city,
    period,
    minute_bin,
    count(*) AS num_incidents,
    sum(count(*)) OVER (stratum ORDER BY minute_bin) / sum(count(*)) OVER stratum AS cumulative_share
FROM (
    SELECT *, CASE WHEN minutes < 0 THEN -1 WHEN minutes >= 30 THEN 30 ELSE floor(minutes)::BIGINT END AS minute_bin
    FROM response_times
)
GROUP BY city, period, minute_bin
WINDOW stratum AS (PARTITION BY city, period)
