SELECT period, n_all, avg_all_minutes, n_distinct, avg_distinct_minutes
FROM (
    SELECT period, count(*) AS n_all, sum(minutes)::DOUBLE / count(minutes) AS avg_all_minutes
    FROM nyc_fires
    GROUP BY period
)
JOIN (
    SELECT period, count(*) AS n_distinct, sum(minutes)::DOUBLE / count(minutes) AS avg_distinct_minutes
    FROM (SELECT DISTINCT * EXCLUDE (seq, batch_no) FROM nyc_fires)
    GROUP BY period
) USING (period)
