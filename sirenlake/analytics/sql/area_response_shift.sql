WITH days AS (
    SELECT area, day, count(*) AS fires, sum(minutes) AS total
    FROM area_fires
    WHERE day IS NOT NULL AND minutes IS NOT NULL
    GROUP BY ALL
), splits AS (
    SELECT
        area,
        day::VARCHAR AS shift_date,
        (sum(fires) OVER earlier)::BIGINT AS n_before,
        (sum(fires) OVER later)::BIGINT AS n_after,
        (sum(total) OVER earlier)::DOUBLE / n_before AS avg_before,
        (sum(total) OVER later)::DOUBLE / n_after AS avg_after
    FROM days
    WINDOW
        earlier AS (PARTITION BY area ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        later AS (PARTITION BY area ORDER BY day ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
    QUALIFY count(*) OVER earlier >= 28 AND count(*) OVER later >= 28
)
SELECT *
FROM splits
QUALIFY row_number() OVER (
    PARTITION BY area ORDER BY round(n_before * n_after * (avg_after - avg_before) ** 2, 9) DESC, shift_date
) = 1
