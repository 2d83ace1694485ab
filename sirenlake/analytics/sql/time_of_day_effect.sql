WITH used AS (
    SELECT
        *,
        avg(minutes) OVER (PARTITION BY city, period) AS period_mean,
        avg(minutes) OVER (PARTITION BY city) AS city_mean
    FROM response_times
    WHERE period <> 'Unknown'
), squares AS (
    SELECT
        city,
        count(*) AS n,
        count(DISTINCT period) AS k,
        sum((period_mean - city_mean) ** 2) AS b,
        sum((minutes - period_mean) ** 2) AS w,
        first(period ORDER BY period_mean DESC, period) AS slowest_period,
        first(period ORDER BY period_mean, period) AS fastest_period
    FROM used
    GROUP BY city
)
SELECT
    city,
    n AS num_incidents,
    k AS n_periods,
    b / nullif(b + w, 0) AS eta_squared,
    (b / nullif(k - 1, 0)) / nullif(w / nullif(n - k, 0), 0) AS f_statistic,
    slowest_period,
    fastest_period
FROM squares
