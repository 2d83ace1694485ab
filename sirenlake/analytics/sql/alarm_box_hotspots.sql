SELECT
    area,
    row_number() OVER (PARTITION BY area ORDER BY count(*) DESC, alarm_box_number) AS position,
    alarm_box_number,
    count(*) AS num_incidents,
    count(*) / sum(count(*)) OVER (PARTITION BY area) AS area_share,
    median((minutes * 100)::BIGINT) / 100 AS median_minutes
FROM nyc_fires
WHERE area IS NOT NULL AND alarm_box_number IS NOT NULL
GROUP BY area, alarm_box_number
QUALIFY position <= 10
