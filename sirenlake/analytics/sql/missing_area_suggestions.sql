SELECT seq, alarm_box_number, suggested_area, box_share
FROM nyc_fires
LEFT JOIN (
    SELECT alarm_box_number, incident_borough AS suggested_area, count(*) / sum(count(*)) OVER box AS box_share
    FROM nyc_raw
    WHERE incident_borough IS NOT NULL
    GROUP BY alarm_box_number, incident_borough
    WINDOW box AS (PARTITION BY alarm_box_number)
    QUALIFY row_number() OVER (box ORDER BY count(*) DESC, incident_borough) = 1
) USING (alarm_box_number)
WHERE area IS NULL
