-- The responses of the readable archive files. A flat file is one response.
SELECT
    city,
    file_id,
    generate_subscripts(responses, 1) AS response_no,
    json_extract(unnest(responses), '$[*]') AS records
FROM archive_files
