SELECT
    period,
    count(*) FILTER (city = 'NYC') AS n_nyc,
    count(*) FILTER (city = 'LA') AS n_la,
    avg(minutes) FILTER (city = 'NYC') - avg(minutes) FILTER (city = 'LA') AS diff_minutes,
    sqrt(var_samp(minutes) FILTER (city = 'NYC') / n_nyc + var_samp(minutes) FILTER (city = 'LA') / n_la) AS std_error,
    diff_minutes - 1.96 * std_error AS ci_low,
    diff_minutes + 1.96 * std_error AS ci_high,
    0 NOT BETWEEN ci_low AND ci_high AS significant
FROM response_times
GROUP BY period
HAVING n_nyc >= 2 AND n_la >= 2
