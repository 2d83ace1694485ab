-- nyc_raw with its call and arrival times, null unless they are real moments in the feed's exact format.
SELECT
    * EXCLUDE (called, arrived),
    if(strftime(called, '%Y-%m-%dT%H:%M:%S.%g') = incident_datetime, epoch_ms(called), NULL) AS call_ms,
    if(strftime(arrived, '%Y-%m-%dT%H:%M:%S.%g') = first_on_scene_datetime, epoch_ms(arrived), NULL) AS arrival_ms
FROM (
    SELECT
        *,
        try_cast(incident_datetime AS TIMESTAMP) AS called,
        try_cast(first_on_scene_datetime AS TIMESTAMP) AS arrived
    FROM nyc_raw
)
