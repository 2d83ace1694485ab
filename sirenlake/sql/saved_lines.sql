-- The numbered and stripped lines of the saved reports.
SELECT
    report_id,
    generate_subscripts(lines, 1) AS line_no,
    regexp_replace(unnest(lines), '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS line
FROM (SELECT report_id, regexp_split_to_array(body, '\r\n|\r|\n') AS lines FROM report_files)
