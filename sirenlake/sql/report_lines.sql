-- The report over the stored tables, over the archives (LA's added to its history) and over the feed pages.
WITH counts AS (
    SELECT 'stored' AS origin, area, num_incidents FROM stored_area_counts
    UNION ALL
    SELECT origin, area, count(*) FILTER (reason IS NULL) FROM nyc_candidates WHERE area IS NOT NULL GROUP BY ALL
), incidents AS (
    SELECT 'stored' AS origin, if(city = 'NYC', 2, 3) AS section_no, period, response_minutes AS minutes
    FROM stored_incidents
    UNION ALL
    SELECT 'archive', 3, period, response_minutes FROM stored_incidents WHERE city = 'LA'
    UNION ALL
    SELECT origin, 2, period, minutes FROM nyc_candidates WHERE reason IS NULL
    UNION ALL
    SELECT origin, 3, period, minutes FROM la_candidates WHERE reason IS NULL
), lines AS (
    SELECT unnest(['stored', 'archive', 'feed']) AS origin, section_no, part, NULL AS label, line
    FROM (VALUES
        (1, 2, 'Average number of fires per neighborhood:'),
        (2, 1, ''),
        (2, 2, 'Average response time per 2-hour period in NYC:'),
        (3, 1, ''),
        (3, 2, 'Average response time per 2-hour period in LA:')
    ) AS headings(section_no, part, line)
    UNION ALL
    SELECT origin, 1, 3, area, coalesce(area, 'None') || ': ' || num_incidents FROM counts
    UNION ALL
    SELECT origin, section_no, 3, period, printf('%s: %.2f minutes', period, sum(minutes)::DOUBLE / count(*))
    FROM incidents
    WHERE minutes IS NOT NULL
    GROUP BY origin, section_no, period
)
SELECT
    origin,
    section_no::BIGINT AS section_no,
    row_number() OVER (PARTITION BY origin, section_no ORDER BY part, label NULLS FIRST) AS line_no,
    line
FROM lines
