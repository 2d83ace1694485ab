-- The period means of both raw tables side by side.
SELECT period, nyc_minutes, la_minutes, nyc_minutes - la_minutes AS diff_minutes
FROM (SELECT period, sum(minutes)::DOUBLE / count(minutes) AS nyc_minutes FROM nyc_fires GROUP BY period)
FULL JOIN (
    SELECT period, sum(wrapped_minutes)::DOUBLE / count(wrapped_minutes) AS la_minutes FROM la_responses GROUP BY period
) USING (period)
