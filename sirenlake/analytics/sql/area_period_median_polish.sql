WITH RECURSIVE sweeps AS (
    SELECT
        0 AS sweep,
        area,
        period,
        (minutes * 100)::DOUBLE AS value,
        0::DOUBLE AS area_effect,
        0::DOUBLE AS period_effect
    FROM area_fires
    WHERE minutes IS NOT NULL
    UNION ALL
    SELECT sweep + 1, area, period, value, next_effect, median(value - next_effect) OVER (PARTITION BY period)
    FROM (SELECT *, median(value - period_effect) OVER (PARTITION BY area) AS next_effect FROM sweeps WHERE sweep < 5)
)
SELECT area, period, count(*) AS num_incidents, any_value(area_effect + period_effect) / 100 AS fitted_minutes
FROM sweeps
WHERE sweep = 5
GROUP BY ALL
