WITH headers AS (
    SELECT
        report_id,
        line_no,
        regexp_extract(line, '^Average response time per 2-hour period in (NYC|LA):$', 1) AS city,
        row_number() OVER (PARTITION BY report_id ORDER BY line_no) AS section_no,
        line_no = max(line_no) OVER (PARTITION BY report_id, line) AS is_latest
    FROM saved_lines
    WHERE city <> ''
)
SELECT
    report_id,
    line_no,
    section_no,
    city,
    split_part(line, ': ', 1) AS period,
    replace(split_part(line, ': ', 2), ' minutes', '')::DOUBLE AS avg_response_minutes,
    is_latest
FROM saved_lines
ASOF JOIN headers USING (report_id, line_no)
WHERE regexp_full_match(line, '(Unknown|\d\d:\d\d - \d\d:\d\d): -?\d+\.\d\d minutes')
