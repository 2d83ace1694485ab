WITH marked AS (
    SELECT
        *,
        min(line_no) FILTER (contains(line, 'Average number of fires per neighborhood')) OVER report AS opens
    FROM saved_lines
    WINDOW report AS (PARTITION BY report_id)
), section AS (
    SELECT report_id, line_no, string_split(line, ': ') AS pieces
    FROM marked
    WHERE line_no > opens
    WINDOW so_far AS (PARTITION BY report_id ORDER BY line_no)
    QUALIFY NOT bool_or(contains(line, 'Average response time per 2-hour period')) OVER so_far
)
SELECT
    report_id,
    row_number() OVER (PARTITION BY report_id ORDER BY line_no) AS position,
    pieces[1] AS area,
    try_cast(regexp_extract(pieces[2], '^[\s\pZ]*([+-]?\d+)$', 1) AS BIGINT) AS num_incidents
FROM section
WHERE len(pieces) = 2 AND num_incidents IS NOT NULL
