-- The feed pages that were answered with a complete list of records.
SELECT city, page_id, json_extract(document, '$[*]') AS records
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM feed_pages)
WHERE (city = 'NYC' AND status_code = 200 OR city = 'LA' AND status_code NOT BETWEEN 400 AND 599)
    AND json_type(document) = 'ARRAY'
    AND list_has_all(['OBJECT'], json_type(document, '$[*]'))
