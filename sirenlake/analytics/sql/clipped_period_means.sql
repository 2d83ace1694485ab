WITH RECURSIVE passes AS (
    SELECT city, period, count(*) AS n_all, 0::BIGINT AS pass, list(minutes::DOUBLE) AS kept
    FROM response_times
    GROUP BY city, period
    UNION ALL
    SELECT city, period, n_all, pass + 1, [x FOR x IN kept IF abs(x - mean) <= 3 * deviation + 1e-9] AS left_over
    FROM (SELECT *, list_avg(kept) AS mean, list_stddev_pop(kept) AS deviation FROM passes)
    WHERE len(left_over) < len(kept)
)
SELECT
    city,
    period,
    len(kept) AS n_kept,
    n_all - len(kept) AS n_dropped,
    pass AS n_rounds,
    list_avg(kept) AS avg_response_minutes
FROM passes
QUALIFY pass = max(pass) OVER (PARTITION BY city, period)
