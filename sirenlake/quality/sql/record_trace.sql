WITH records AS (
    SELECT 'NYC' AS city, seq, incident_classification_group = 'Structural Fires' AS wanted FROM nyc_raw
    UNION ALL
    SELECT 'LA', seq, on_scene_time_gmt IS NOT NULL FROM la_raw
), candidates AS (
    SELECT 'NYC' AS city, seq, coalesce(reason, 'accepted') AS fate, time_hhmm, period, minutes FROM nyc_candidates
    UNION ALL
    SELECT 'LA', seq, coalesce(reason, 'accepted'), time_hhmm, period, minutes FROM la_candidates
)
SELECT
    city,
    seq,
    coalesce(fate, if(wanted, 'not_flagged_valid', 'outside_feed_filter')) AS outcome,
    if(fate = 'accepted', time_hhmm, NULL) AS time_hhmm,
    if(fate = 'accepted', period, NULL) AS period,
    if(fate = 'accepted', minutes::DOUBLE, NULL) AS response_minutes
FROM records
LEFT JOIN candidates USING (city, seq)
