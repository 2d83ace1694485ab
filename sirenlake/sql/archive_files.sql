-- Every archive file with its status; responses is null unless the file has its city's layout.
WITH files AS (
    SELECT 'NYC' AS city, file_id, body FROM nyc_archive
    UNION ALL
    SELECT 'LA', file_id, body FROM la_archive
), documents AS (
    SELECT *, CASE WHEN json_valid(body) THEN if(city = 'NYC', body, '[' || body || ']') END AS document
    FROM files
)
SELECT
    city,
    file_id,
    CASE WHEN json_type(document) = 'ARRAY'
        AND list_has_all(['ARRAY'], json_type(document, '$[*]'))
        AND list_has_all(['OBJECT'], json_type(document, '$[*][*]'))
    THEN json_extract(document, '$[*]') END AS responses,
    CASE
        WHEN body IS NULL THEN 'missing'
        WHEN document IS NULL THEN 'undecodable'
        WHEN responses IS NULL THEN 'wrong_layout'
        WHEN len(json_type(document, '$[*][*]')) = 0 THEN 'empty'
        ELSE 'ok'
    END AS status
FROM documents
