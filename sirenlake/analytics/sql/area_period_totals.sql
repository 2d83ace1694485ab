SELECT
    level,
    if(level IN ('cell', 'area'), area, 'ALL') AS area,
    if(level IN ('cell', 'period'), period, 'ALL') AS period,
    count(*) AS num_incidents,
    sum(minutes)::DOUBLE / count(minutes) AS avg_response_minutes
FROM (SELECT *, unnest(['cell', 'area', 'period', 'all']) AS level FROM area_fires)
GROUP BY 1, 2, 3
