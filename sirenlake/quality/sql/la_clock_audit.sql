SELECT
    seq,
    incident_number,
    time_hhmm,
    minutes::DOUBLE AS signed_minutes,
    wrapped_minutes::DOUBLE AS wrapped_minutes,
    if(wrapped_minutes <= 360, 'midnight', 'clock_error') AS cause
FROM la_responses
WHERE arrived < created
