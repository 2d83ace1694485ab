SELECT
    period,
    count(*) AS num_responses,
    count(*) FILTER (arrived < created) AS n_negative,
    sum(minutes)::DOUBLE / count(minutes) AS avg_signed_minutes,
    sum(wrapped_minutes)::DOUBLE / count(wrapped_minutes) AS avg_wrapped_minutes
FROM la_responses
GROUP BY period
