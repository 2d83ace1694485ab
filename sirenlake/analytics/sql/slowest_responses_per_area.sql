SELECT
    area,
    period,
    row_number() OVER (PARTITION BY area, period ORDER BY minutes DESC, incident_id) AS position,
    incident_id,
    incident_date,
    minutes::DOUBLE AS response_minutes
FROM (SELECT DISTINCT * FROM area_fires WHERE minutes IS NOT NULL)
QUALIFY position <= 10
